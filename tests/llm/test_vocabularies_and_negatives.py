"""Word tries, aligned tokenizers and hard negatives against the tokenizer libraries and plain versions."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latewing.llm import alignment, hard_negatives, word_trie

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Invented texts: repeated, empty, very long, in several scripts, and with the strings of special tokens.
TEXTS = ["The delayed planes' delays were relayed.", "the delay", "the delay", "", None, " \n\t ", "it's 1234 İSTANBUL ΣΑΣ ﬁ",
         "日本語のテキスト😀", "x<|endoftext|>y <|startoftext|>", "a" * 3000, "relay " * 5000, "\x00 a\x00b", "▁under▁score",
         "tab\there  and   spaces ", "Ünïcödé naïve café"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_trie_branches_share_prefixes():
    assert list(word_trie.trie_branches({"delay", "delays", "dean", "a"})) == [(0, "a"), (0, "dean"), (2, "delay"), (5, "delays")]


library, byte_library = Tokenizer.from_file(WORDS), Tokenizer.from_file(BYTES)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=5))
def test_trie_encoding_is_the_librarys(texts):
    encoder = word_trie.trie_encoder(WORDS)
    for text, ids in zip(texts, encoder.encode(texts)):
        known = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == known
        assert encoder.decode(ids) == library.decode(known, skip_special_tokens=False)


def test_round_trip_of_a_table(docs):
    for row in docs.select("text", word_trie.round_trip(F.col("text"), WORDS).alias("both")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.both.ids, "<u4").tolist() == ids
        assert row.both.decoded == library.decode(ids, skip_special_tokens=False)
    assert docs.limit(0).select(word_trie.round_trip(F.col("text"), WORDS)).count() == 0


ends = st.sets(st.integers(1, 60), max_size=40).map(lambda s: sorted(s | {61}))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_byte_level_ids_are_the_librarys(text):
    byte_library.encode_special_tokens = True
    for t in (text, text + "<|endoftext|>"):
        assert alignment.vocabulary(BYTES).encode([t])[0] == byte_library.encode(" " + t, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(ends, ends)
def test_stretches_cut_at_every_common_end(a, b):
    cuts, links = [], []
    for i, k, j, m, one_to_one in alignment.aligned_stretches(a, b):
        assert a[k - 1] == b[m - 1] and (not one_to_one or a[i:k] == b[j:m])
        cuts += a[i:k] if one_to_one else [a[k - 1]]
        links += list(zip(range(i, k), range(j, m))) if one_to_one else list(alignment.overlaps(a, b, i, k, j, m))
    assert cuts == sorted({*a} & {*b})
    assert links == [(sum(x < end for x in a), sum(x < end for x in b)) for end in sorted({*a} | {*b})]


def test_aligned_texts_match_a_plain_count(spark, docs, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_WORDS", 10)
    monkeypatch.setattr(alignment, "GROUP_CHARS", 50)
    first, second = alignment.vocabulary(BYTES), alignment.vocabulary(PIECES)
    links, written = {}, {}
    for i, text in enumerate(TEXTS):
        ids = [v.encode([text or ""])[0] for v in (first, second)]
        tokens = [[v.pieces[t] for t in x] for v, x in zip((first, second), ids)]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            links[i], written[i] = [], None
            continue
        a, b = ([sum(map(len, t[:k + 1])) for k in range(len(t))] if len(t) < 200 else np.cumsum([*map(len, t)]).tolist() for t in tokens)
        whole = np.array(sorted({*a} | {*b}))
        links[i] = [(ids[0][x], ids[1][y]) for x, y in zip(np.searchsorted(a, whole), np.searchsorted(b, whole))]
        cuts = [(a.index(e) + 1, b.index(e) + 1) for e in sorted({*a} & {*b})]
        written[i] = [(ids[0][x:x2], ids[1][y:y2]) for (x, y), (x2, y2) in zip([(0, 0), *cuts], cuts)]
    counts = Counter(pair for found in links.values() for pair in found)
    highest = {b: n for (_, b), n in sorted(counts.items(), key=lambda pair: pair[1])}
    for row in alignment.align_tokenizers(docs, BYTES, PIECES).collect():
        found, groups = links[row.id], written[row.id]
        best = sum(counts[p] == highest[p[1]] for p in found)
        assert (row.n_links, row.n_best, row.count_sum) == (len(found), best, sum(counts[p] for p in found))
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups or [])
        assert row.n_groups == len(groups or []) and row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
    assert alignment.align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t\xa0\x1cab'1.é日▁"), max_size=30))
def test_words_encode_alone_as_in_their_text(text):
    for v in (alignment.vocabulary(BYTES), alignment.vocabulary(PIECES)):
        if "▁" in text and v is alignment.vocabulary(PIECES):
            continue  # such texts lose bytes and have no tokens
        assert v.encode([text])[0] == [i for ids in v.encode(alignment.words_of(text)) for i in ids]


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 20), st.integers(0, 2**32 - 1), st.sampled_from([1, 300, 10**7]))
def test_table_scores_are_inner_products(width, seed, size):
    rng = np.random.default_rng(seed)
    rows, anchors = rng.integers(-size, size + 1, (30, width)), rng.integers(-size, size + 1, (5, width))
    got = hard_negatives.exact_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
    assert (got == rows @ anchors.T).all()


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0.3, 0.5, 11)], int(i % 3)) for i in range(150)]
    rows += [(150 + i, rows[i % 7][1], i % 3) for i in range(40)]  # equal vectors, so scores tie
    odd = [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")], 1), (1003, [float("inf")], 1), (1004, [9.0] * 11, None),
           (None, [9.0] * 11, 1), (1005, [], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int")
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()}
    fixed = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    want = set()
    for anchor, vector, label in fixed:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in fixed if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:3]
            want |= {(anchor, positive, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(fits)}
    assert got == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0
