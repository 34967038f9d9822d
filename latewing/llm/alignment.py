"""Tokens of two vocabularies aligned by the bytes they cover, and how often each pair of ids meets."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, compress, repeat
from operator import add

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.storage import stored
from latewing.llm.transducers import byte_signs

# Texts worked on at once, in characters; words in a block of texts; distinct words that a task remembers.
GROUP_CHARS, BLOCK_WORDS, MOST_WORDS = 1_000_000, 1_000_000, 200_000
# How byte-level vocabularies cut texts before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK_BESIDE_SPACE, WORD_START = re.compile(r"(?:^|\s) | \Z"), re.compile(r"(?<=\S)(?= )(?! \Z)")


class Vocabulary:
    """Ids of texts, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]) -> None:
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], dtype=np.int64)

    def bytes_of(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary, which reads each text after a space; strings of special tokens are plain text.

    The file's tokens must be numbered in the order of their merges; then encoding by ranks gives the
    same ids as by merges, in less time.
    """
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    signs = {s: b for b, s in enumerate(byte_signs())}
    pieces = {i: bytes(signs[s] for s in token) for token, i in ids.items() if all(s in signs for s in token)}
    special = {token: i for token, i in ids.items() if i not in pieces or token.startswith("<|")}
    library = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, special_tokens=special,
                                mergeable_ranks={p: i for i, p in pieces.items() if i not in special.values()})
    return Vocabulary(lambda texts: [library.encode_ordinary(" " + t) for t in texts],
                      [pieces.get(i, b"") for i in range(max(ids.values()) + 1)])


def piece_vocabulary(path: str) -> Vocabulary:
    """A sentencepiece vocabulary, which puts a space before each text itself."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)

    def content(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("the vocabulary has pieces that reach over the beginning of a word")
    return Vocabulary(lambda texts: library.encode(texts, num_threads=1), list(map(content, pieces)))


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each file and Python worker: sentencepiece for ``.model`` files, else byte-level."""
    return piece_vocabulary(path) if path.endswith(".model") else byte_level_vocabulary(path)


def aligned_stretches(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Stretches ``a[i:k]``, ``b[j:m]`` as (i, k, j, m, one_to_one) that cover the same bytes.

    ``a`` and ``b`` are the rising ends of two token sequences over one text. While tokens
    match one to one, their ends agree at a fixed shift between the indices: slices of doubling
    width are compared, then of halving width where they first differ, so such a stretch is
    jumped in few steps. Where ends differ, the side that lags moves on until both meet: that is
    one irregular group, after which the shift is another.
    """
    i = j = 0
    while i < len(a):
        start, width = i, 1
        while i < len(a) and a[i:i + width] == b[j:j + width]:
            i, j, width = i + width, j + width, 2 * width
        while width > 1:
            width //= 2
            if i + width <= len(a) and a[i:i + width] == b[j:j + width]:
                i, j = i + width, j + width
        if i > start:
            past = max(0, i - len(a))  # the last slice may have reached over the end
            i, j = i - past, j - past
            yield start, i, j - (i - start), j, True
            if i == len(a):
                return
        k, m = i, j
        while a[k] != b[m]:
            if a[k] < b[m]:
                k += 1
            else:
                m += 1
        yield i, k + 1, j, m + 1, False
        i, j = k + 1, m + 1


def overlaps(a: list[int], b: list[int], i: int, k: int, j: int, m: int) -> Iterator[tuple[int, int]]:
    """Index pairs in ``a[i:k]`` and ``b[j:m]``, one group, whose tokens share a byte."""
    while i < k and j < m:
        yield i, j
        here, there = a[i], b[j]
        i += here <= there
        j += there <= here


def words_of(text: str) -> list[str]:
    """``text`` after a space, cut before each space that follows a visible character; each word's first space is left out.

    Tokens of both kinds of vocabulary begin at every such place, so words can be encoded alone. A
    single space at the end stays with the word before it, as nothing would be left of it.
    """
    return text.split(" ") if not BLANK_BESIDE_SPACE.search(text) else [w[1:] for w in WORD_START.split(" " + text)]


class WordAligner:
    """Aligns each distinct word of many texts once: the words that are new are encoded and aligned as one long sequence."""

    def __init__(self, first: Vocabulary, second: Vocabulary) -> None:
        self.first, self.second = first, second
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []  # of each word, as first id * second's size + second id
        self.counts = np.empty((0, 4), np.int64)  # tokens of both, groups, links; zeros if bytes were lost

    def learn(self, words: Iterable[str]) -> None:
        new = [w for w in words if w not in self.numbers]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        encoded = [v.encode(new) for v in (self.first, self.second)]
        given = [(" " + w).encode() for w in new]
        ids = [list(chain.from_iterable(e)) for e in encoded]
        sound = [True] * len(new)
        if any(v.bytes_of(i) != b"".join(given) for v, i in zip((self.first, self.second), ids)):
            sound = [self.first.bytes_of(a) == g == self.second.bytes_of(b) for g, a, b in zip(given, *encoded)]
            ids = [list(chain.from_iterable(compress(e, sound))) for e in encoded]
        groups, links, group_ends, link_ends = self.align(*ids)
        ends = np.cumsum([len(g) * s for g, s in zip(given, sound)])
        cuts = [np.searchsorted(np.array(e, np.int64), ends, "right").tolist() for e in (group_ends, link_ends)]
        self.groups += [";".join(groups[i:k]) for i, k in zip([0, *cuts[0]], cuts[0])]
        self.links += [links[i:k] for i, k in zip([0, *cuts[1]], cuts[1])]
        counts = [[len(x) * s for x, s in zip(e, sound)] for e in encoded] + [np.diff(c, prepend=0) for c in cuts]
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64).reshape(4, -1).T])

    def align(self, ids_a: list[int], ids_b: list[int]) -> tuple[list[str], np.ndarray, list[int], list[int]]:
        """Groups written out, links, and the bytes at which each group and each link ends."""
        a, b = self.first.sizes[ids_a].cumsum().tolist(), self.second.sizes[ids_b].cumsum().tolist()
        names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
        groups, group_ends, link_a, link_b, link_ends = [], [], [], [], []
        for i, k, j, m, one_to_one in aligned_stretches(a, b):
            if one_to_one:
                groups.extend(map(add, map(add, names_a[i:k], repeat("|")), names_b[j:m]))
                group_ends.extend(a[i:k])
                link_a.extend(ids_a[i:k])
                link_b.extend(ids_b[j:m])
                link_ends.extend(a[i:k])
            else:
                groups.append(",".join(names_a[i:k]) + "|" + ",".join(names_b[j:m]))
                group_ends.append(a[k - 1])
                for x, y in overlaps(a, b, i, k, j, m):
                    link_a.append(ids_a[x])
                    link_b.append(ids_b[y])
                    link_ends.append(min(a[x], b[y]))
        links = np.array(link_a, np.int64) * len(self.second.pieces) + np.array(link_b, np.int64)
        return groups, links, group_ends, link_ends


_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, words binary, "
            "word_links binary, word_sizes binary, pairs array<struct<a: int, b: int, n: long>>")


def _aligner(first_path: str, second_path: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Aligns texts in blocks. A text becomes numbers of words, a word places in the block's table of distinct id pairs;
    a block's first row carries its words and pairs."""
    def block_of(rows: list[tuple], texts: list[np.ndarray], aligner: WordAligner, number: int) -> pd.DataFrame:
        used, words, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        links = [aligner.links[w] for w in used]
        sizes = np.array([len(x) for x in links], "<u4")
        found, places = np.unique(np.concatenate([np.empty(0, np.int64), *links]), return_inverse=True)
        counts = np.bincount(places, np.repeat(times, sizes), len(found)).astype(np.int64)
        out = pd.DataFrame(rows, columns=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        out["block"] = (TaskContext.get().partitionId() << 32) + number
        cuts = np.cumsum([len(text) for text in texts])
        out["words"] = [words[end - len(text):end].astype("<u4").tobytes() for end, text in zip(cuts, texts)]
        a, b = np.divmod(found, len(aligner.second.pieces))
        pairs = [{"a": x, "b": y, "n": n} for x, y, n in zip(a.tolist(), b.tolist(), counts.tolist())]
        for name, value in (("word_links", places.astype("<u4").tobytes()), ("word_sizes", sizes.tobytes()), ("pairs", pairs)):
            out[name] = [value] + [None] * (len(out) - 1)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = WordAligner(vocabulary(first_path), vocabulary(second_path))
        rows, texts, waiting, number = [], [], 0, 0
        for batch in batches:
            groups = (batch["text"].str.len().cumsum() // GROUP_CHARS).to_numpy()
            for _, part in batch.groupby(groups):
                split = [words_of(text) if text else [] for text in part["text"]]
                aligner.learn(set().union(*split))
                for i, words in zip(part["id"], split):
                    numbers = np.array(list(map(aligner.numbers.__getitem__, words)), np.int64)
                    counts = aligner.counts[numbers]
                    if len(words) and counts[:, 3].all():
                        written = ";".join(map(aligner.groups.__getitem__, numbers.tolist()))
                        rows.append((i, *counts.sum(axis=0).tolist(), hashlib.sha256(written.encode()).hexdigest()))
                    else:
                        numbers = numbers[:0]
                        rows.append((i, 0, 0, 0, 0, ""))
                    texts.append(numbers)
                    waiting += len(numbers)
                if waiting > BLOCK_WORDS or len(aligner.numbers) > MOST_WORDS:
                    yield block_of(rows, texts, aligner, number)
                    rows, texts, waiting, number = [], [], 0, number + 1
                    if len(aligner.numbers) > MOST_WORDS:
                        aligner.forget()
        if rows:
            yield block_of(rows, texts, aligner, number)

    return run


def _count_links(key: tuple, rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Each text's links, summed over the corpus-wide counts of the id pairs in its block."""
    pairs = pairs.sort_values("place")
    carrier = rows[rows["word_sizes"].notna()].iloc[0]
    places, sizes = (np.frombuffer(carrier[c], "<u4") for c in ("word_links", "word_sizes"))
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    by_word = [np.add.reduceat(pairs[c].to_numpy(np.int64)[places], starts) if len(starts) else starts for c in ("best", "total")]
    words = [np.frombuffer(x, "<u4") for x in rows["words"]]
    best, total = ([int(sums[w].sum()) for w in words] for sums in by_word)
    return rows.drop(columns=["block", "words", "word_links", "word_sizes"]).assign(n_best=best, count_sum=total)


def align_tokenizers(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's tokens in two vocabularies, cut into groups where tokens of both end at the same byte.

    Returns ``id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2``, the ids in order), and ``n_links``: pairs of tokens that share a byte. A
    pair of ids counts as often as the whole corpus links it. ``count_sum`` adds these counts over
    a text's links; ``n_best`` are the links whose count no other partner of their second id
    exceeds. Texts that are null or empty, or that a vocabulary can't give back byte for byte, have
    no tokens: zeros and an empty digest. Repeated rows count each time.

    A word that many texts hold is aligned once in each task. Texts leave it as numbers into the word
    and pair tables of their block, so that what is shuffled to look up counts is one row for each
    distinct pair of a block, not for each link.
    ``first`` and ``second`` are tokenizer files on every machine.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    aligned = stored(rows.mapInPandas(_aligner(first, second), f"id {kind}, {_ALIGNED}"), "aligned")
    pairs = aligned.where("pairs is not null").select(
        F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair")).select("of_block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    counted = totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = pairs.join(counted, ["a", "b"]).select("of_block", "place", "total", "best")
    return (aligned.drop("pairs").groupBy("block").cogroup(looked_up.groupBy("of_block"))
            .applyInPandas(_count_links, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                         "groups_sha256 string, n_best long, count_sum long"))
