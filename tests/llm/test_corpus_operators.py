"""Corpus operators against plain versions of the same work, on small rows made up for these tests."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latewing.llm import (decontamination, digests, line_dedup, packing, page_text, quality, sharding, simhash,
                          toxicity, transducers)

LONG = "the same long notice stands in every one of these texts"
TEXTS = [None, "", " ", "one", "one two", f"{LONG}\nshort\nown line 1", f"  {LONG.upper()}\t\nown line 2", LONG, LONG,
         f"{LONG}\n{LONG}\nend", "a b c d e f g " * 3000, "x\n\n\ny", "Ünïcode Straße ΑΣ 😀 \x00\x1c end"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, id string")


def empty(docs):
    return docs.where("doc_id < 0")


def test_lines_repeated_in_five_documents_stay_once(docs):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    keys = {i: [x.strip(line_dedup.BLANKS).lower() if x.isascii() else x for x in (t or "").split("\n")] for i, t in enumerate(TEXTS)}
    holders = [i for i in keys if LONG in keys[i]]
    assert len(holders) == 5
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if k != LONG or i == max(holders)]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].id == "extra"
    assert line_dedup.drop_repeated_lines(empty(docs)).count() == 0


def test_shards_follow_weights_and_move_only_to_new_ones(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("s"),
                                      sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("grown"))
    assert rows.where("s <> grown and grown <> 3").count() == 0
    sizes = {r.s: r["count"] for r in rows.groupBy("s").count().collect()}
    assert abs(sizes[2] - 10_000) < 400 and abs(sizes[0] - 5_000) < 400
    copies = rows.union(rows.where("k = 7").crossJoin(spark.range(50)).drop("id"))
    for s, slots in sharding.with_slots(copies, "s", "k").groupBy("s").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.with_slots(rows.where("k < 0"), "s", "k").count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark, docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=400) for _ in range(12)]
    texts = [*TEXTS, *(" ".join(b) for b in base)]
    texts += [" ".join([*b[:-k], *rng.choices(words, k=k)]) for b in base for k in (1, 2, 5, 9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r for r in simhash.near_duplicate_groups(rows).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fp % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    assert [got[i].component for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(rows)
    largest = {g: i for i, g in enumerate(group)}
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(largest.values())
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0


def test_chain_keys_catch_every_close_pair(spark):
    rng = random.Random(9)
    rows, pairs = [], 300
    for i in range(pairs):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 3)))
        rows += [(2 * i, a - (a >> 63 << 64)), (2 * i + 1, b - (b >> 63 << 64))]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fp long")).distinct().collect()
    assert {(r.a, r.b) for r in links} == {(2 * i, 2 * i + 1) for i in range(pairs)}


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_passages_found_within_budget_and_only_then(spark, docs):
    rng = random.Random(2)
    items = [(str(i), " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(25))) for i in range(8)]
    finder = decontamination.PassageFinder(items, 0.1)
    for _ in range(150):
        key, item = rng.choice(items)
        signs = list(item)
        for _ in range(rng.randint(0, int(len(item) * 0.13))):
            at = rng.randrange(len(signs))
            signs[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        text = f"before it, {''.join(signs)}; after"
        edits = plain_distance(item, decontamination.plain_words(text))
        assert finder.find(text) == ([(key, edits)] if edits <= int(len(item) * 0.1) else [])
    bench = spark.createDataFrame([(1, LONG), (2, None), (None, "x")], "item_id int, text string")
    found = docs.select("doc_id", F.size(decontamination.benchmark_matches(F.col("text"), bench)).alias("n"))
    assert {r.doc_id for r in found.where("n > 0").collect()} == {5, 6, 7, 8, 9}
    assert docs.select(F.size(decontamination.benchmark_matches(F.col("text"), bench.limit(0)))).distinct().first()[0] == 0


def test_token_counts_and_ids_equal_the_library():
    folder = os.environ["TOKENIZER_DIR"]
    texts = [t or "" for t in TEXTS] + ["it's 'S <|endoftext|> x\r\n\t  y", "a\x85b\x01 ᠎c 12½Ⅷ", "ab" * 50_000 + " c d" * 9_000]
    path = os.path.join(folder, "byte_bpe_50k.json")
    counter, library = transducers.token_counter(path), Tokenizer.from_file(path)
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    encoder = packing.WordEncoder(os.path.join(folder, "word_bpe_49k.json"))
    for t in texts:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == encoder.library.encode(t, add_special_tokens=False).ids


def test_packing_fills_sequences_without_loss(spark, docs):
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=64)
    assert {r.id: r.n for r in pieces.groupBy("id").agg(F.sum("length").alias("n")).collect()}[0] == 1
    rng = random.Random(3)
    rows = spark.createDataFrame([(i, rng.randint(1, 64)) for i in range(3000)], "id long, length long")
    packed = packing.pack(rows, capacity=64, part_rows=500).collect()
    bins = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert len(packed) == 3000 and max(bins.values()) <= 64
    assert len(bins) <= 1.01 * packing.fewest_bins(np.array([r.length for r in packed]), 64)
    assert packing.pack(rows.limit(0), 64).count() == 0


def test_packing_keeps_parts_small_where_no_bin_fills(spark):
    rows = spark.range(4000).select("id", (F.lit(1400) + F.col("id") * 7919 % 600).alias("length"))
    packed = packing.pack(rows, part_rows=500).collect()
    tasks, bins = Counter((-r.sequence_id - 1) >> 32 for r in packed), Counter()
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == bins[r.sequence_id]
        bins[r.sequence_id] += r.length
    assert len(packed) == 4000 and max(bins.values()) <= 4096 and len(bins) <= 2002
    assert max(tasks.values()) < 700


def test_digests_tell_edited_from_other_texts():
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n)) for n in (60, 400, 3000)]
    rarity = np.arange(digests.LEVELS)[::-1].copy()

    def digest(text):
        data, ends = digests._joined([text])
        return digests.digest(data.tobytes(), rarity[digests.window_entropies(data)]) if len(data) else ""

    for a, b in zip(texts, texts[1:] + texts[:1]):
        edited = a[:len(a) * 3 // 4] + b[:len(a) // 4]
        assert digests.likeness(digest(a), digest(edited)) > 0.5 > 0.2 > digests.likeness(digest(a), digest(b))
    assert digests.likeness("", "") == 1 and digests.likeness("", digest("short")) == 0
    data = np.frombuffer(texts[1].encode(), np.uint8)
    counts = np.bincount(data[100:100 + digests.WINDOW]) / digests.WINDOW
    exact = -(counts[counts > 0] * np.log2(counts[counts > 0])).sum() / np.log2(digests.WINDOW) * (digests.LEVELS - 1)
    assert abs(int(digests.window_entropies(data)[100]) - exact) < 2


# Made-up page with the usual clutter around an article.
PAGE = """<html><head><title>t</title><style>p{{}}</style><script>var a="<p>no</p>"</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {0}</h1><p>First &amp; <b>bold</b>
 text {0}<p>Second&nbsp;block<br>goes on<div class="ad">Buy</div><section class="comments"><p>Nice!</p></section></article>
<aside>Side</aside><form><p>Mail</p></form><footer>&copy; {0}</footer>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(5)]
    rows += [(5, None, None), (6, "https://b.example/", ""), (7, "nonsense", "<div><p>plain words</p></div>"), (8, "https://b.example/", "<p title='")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert all(got[i] == f"Title {i}\nFirst & bold text {i}\nSecond block goes on" for i in range(5))
    assert got[5] == got[6] == "" and got[7] == "plain words" and len(got) == 9
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def main_texts(spark, pages, host="https://c.example"):
    rows = spark.createDataFrame([(i, f"{host}/{i}", p) for i, p in enumerate(pages)], "id long, url string, html string")
    return [r.main_text for r in page_text.extract_main_text(rows).orderBy("id").collect()]


def test_classes_that_describe_the_page_exclude_nothing(spark):
    pages = ["<html class='cookies-enabled'><head><title>t</title><body class='has-sidebar search'><article class='category-search'>"
             f"<header class='entry-header'><h1>Title {i}</h1></header><p>Text {i}</p><div class='share-buttons'>Send</div></article>"
             "<div class='comments-area'><article><p>Nice!</p></article></div>" for i in range(4)]
    assert main_texts(spark, pages) == [f"Title {i}\nText {i}" for i in range(4)]


def test_pages_of_one_host_may_differ_in_template(spark):
    pages = [f"<body><article><p>Article {i}</p></article>" for i in range(3)]
    pages += [f"<body><div><p>Older page {i}</p></div><form><p>Mail {i}</p></form>" for i in range(3)]
    assert main_texts(spark, pages) == [*(f"Article {i}" for i in range(3)), *(f"Older page {i}" for i in range(3))]


@pytest.mark.parametrize("page, lines", [
    ("<p>One <svg class='i'/> line</p><p>Two</p><svg><text>no</text></svg>", ["One line", "Two"]),
    ("<p>One <svg><title>no</title><path/></svg>line<button>no</button></p><p>Two</p>", ["One line", "Two"]),
    ("<p>One</p><button>no<p>Two</p><div><button>no</div><p>Three</p>", ["One", "Two", "Three"]),
    ("<p>One</p><div><select><option>no<option>no</div><p>Two</p><iframe src='x'/><p>Three</p>", ["One", "Two", "Three"]),
    ("<p>One<button><div>no</div></button><select><option>no</select> line<iframe>no</iframe></p>", ["One line"]),
    ("<p>One<script>no</script> line</p><template><p>no</p></template><svg><svg><p>Two</p>", ["One line", "Two"])])
def test_hidden_elements_end_with_their_parent(page, lines):
    for form in (f"<html><head><title>no<body><article>{page}</article>", page):
        assert [text for _, text, _ in page_text.text_blocks(form)] == lines


def test_only_text_of_different_pages_is_fixed(spark):
    pages = [f"<div><h2>Our shop</h2><p>Words {i}</p></div>" for i in range(4)]
    pages += ["<div><h2>Our shop</h2><p>Words</p><blockquote>Once</blockquote></div>", "<form><div><p>All in a form</p></div></form>"]
    assert main_texts(spark, pages) == [*(f"Words {i}" for i in range(4)), "Words\nOnce", "All in a form"]
    copies = ["<div><h1>Title</h1><p>Words</p></div>"] * 4
    assert main_texts(spark, copies) == ["Title\nWords"] * 4


def test_wrappers_mark_slots_options_and_repeats():
    a = page_text.page_parts([("p", "same", 0), ("li", "x", 1), ("li", "y", 1), ("h", "one", 0)])
    b = page_text.page_parts([("p", "same", 0), ("li", "z", 1), ("q", "more", 0), ("h", "two", 0)])
    merged = {tuple(p[0]): (p[1] is None, p[2], p[3]) for p in page_text.align(a, b)}
    assert merged == {("p",): (False, False, False), ("li",): (True, False, True), ("q",): (False, True, False), ("h",): (True, False, False)}


def test_clause_grammar():
    model = toxicity.ToxicityModel(["grobi"], np.array([4.0, 5, 1, 1, 1, -3]))
    meanings = {"what a grobian.": 0, "you are a grobian": 1, "not grobian at all": 2, "he said: fine; they wrote grobian": 3, "i will kill them": 4}
    for text, at in meanings.items():
        assert np.flatnonzero(model.meanings(text)).tolist() == [at], text
    for start, at in {"you ": 1, "they wrote ": 3, "fine. ": 0}.items():  # clauses count from their beginning, however long
        assert np.flatnonzero(model.meanings(start + "word " * 300 + "grobian")).tolist() == [at]
    assert model.meanings("grobian! you grobian; grobian").tolist() == [2, 1, 0, 0, 0]
    assert model.score("you grobian!") > 0.5 > model.score("") and model.meanings("a kind word").sum() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    def text(i):
        words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(60)]
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["zwurgol", "zwurgolen", "plonkert"])  # made-up insults
        return " ".join(w + "%%" if i % 4 == 0 else w for w in words)
    rows = [(i, text(i), int(i % 3 == 0), int(i % 4 != 0)) for i in range(900)] + [(900, None, 0, None), (901, "", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_held_out_accuracy_of_both_classifiers(spark, labelled):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic", "quality")
    model = toxicity.train_toxicity_model(docs, labels, F.col("id") % 5 != 0)
    good = quality.train_quality_model(docs, labels, F.col("id") % 5 != 0)
    rows = labelled.where("doc_id % 5 = 0").select(
        "toxic", "quality", toxicity.toxicity_scores(F.col("text"), model).alias("t"),
        quality.quality_scores(spark, F.col("text"), good).alias("q")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in rows)
    assert np.mean([(r.t > 0.5) == bool(r.toxic) for r in rows if r.toxic is not None]) > 0.97
    assert np.mean([(r.q > 0.5) == bool(r.quality) for r in rows if r.quality is not None]) > 0.97


def test_classifiers_without_labels_give_constant_scores(spark, labelled):
    docs, none = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic", "quality").limit(0)
    scores = quality.quality_scores(spark, F.col("text"), quality.train_quality_model(docs, none))
    assert docs.limit(5).select(scores.alias("s")).distinct().count() == 1
    assert toxicity.train_toxicity_model(docs, none).score("") < 0.5


def test_a_repeated_line_survives_the_removal_of_near_duplicates(spark):
    words = " ".join(f"word{i}" for i in range(300))
    texts = [f"{LONG}\nown text {i} of {'x y z'.split()[i % 3]} {i * i}" for i in range(5)] + [f"{words} {LONG}"] * 2 + [f"{words}\n{LONG}"] * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = line_dedup.drop_repeated_lines(table).select("doc_id", "text")
    kept = [r.text for r in simhash.drop_near_duplicates(cleaned).collect()]
    assert sum(LONG in t.split("\n") for t in kept) == 1


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    table = spark.createDataFrame([(1, f"{LONG}\nfirst"), (1, "only here\nsecond")] + [(i, LONG) for i in range(2, 7)], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(table).collect())
    assert got == [(1, "first"), (1, "only here\nsecond")] + [(i, "") for i in range(2, 6)] + [(6, LONG)]
