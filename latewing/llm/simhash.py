"""SimHash fingerprints of word shingles, and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.components import connected_components
from latewing.llm.storage import stored

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint: each bit as in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*[part[k:] for k in range(shingle_words)])) if n > 1 or len(words) == shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every row, from its whole text.

    Words are runs of non-blank characters, A-Z in lower case. Texts with fewer words than a
    shingle are one shingle; null, empty and blank texts have fingerprint 0.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(prints.view(np.int64))

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    udf = F.pandas_udf(run, "long")
    return docs.select(F.col(f"`{id_col}`").alias("id"), udf(F.col(f"`{text_col}`")).alias("fp"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the max_bits + 1 nearly equal segments of 64 bits."""
    m = max_bits + 1
    cuts = [64 * i // m for i in range(m + 1)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def _bits(fp: Column, lo: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << width) - 1))


def _chain_keys(fp: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one.

    In a ring of max_bits + 1 segments, some start has no difference in its first segment and
    at most k - 1 in the first k, for every k. So its second segment differs in one bit at
    most, and one half of that segment agrees: the key is the first segment with that half.
    """
    ring = _segments(max_bits)
    keys = []
    for i, (lo, width) in enumerate(ring):
        nlo, nwidth = ring[(i + 1) % len(ring)]
        half = nwidth // 2
        for side, (hlo, hwidth) in enumerate(((nlo, half), (nlo + half, nwidth - half))):
            keys.append(F.struct(F.lit(2 * i + side).alias("chain"),
                                 F.shiftleft(_bits(fp, lo, width), hwidth).bitwiseOR(_bits(fp, hlo, hwidth)).alias("bits")))
    return F.array(*keys)


def _chain_holds(x: Column, start: int, max_bits: int) -> Column:
    """Whether the differing bits ``x``, summed over segments from ``start`` on, stay within every budget."""
    ring = _segments(max_bits)
    total, holds = F.lit(0), F.lit(True)
    for k in range(len(ring)):
        total = total + F.bit_count(_bits(x, *ring[(start + k) % len(ring)]))
        holds = holds & (total <= k)
    return holds


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a`` < ``b``: every two distinct values of ``fp`` (unique, with ``node``) within ``max_bits`` of each other.

    Candidates share a chain key; they are pruned by the chain's budgets, which bound the
    whole distance, too.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be from 1 to 15")
    keyed = prints.select("node", "fp", F.explode(_chain_keys(F.col("fp"), max_bits)).alias("k")).select("node", "fp", "k.*")
    other = keyed.select(F.col("node").alias("node2"), F.col("fp").alias("fp2"), F.col("chain").alias("chain2"), F.col("bits").alias("bits2"))
    x = F.col("fp").bitwiseXOR(F.col("fp2"))
    within = F.lit(False)
    for start in range(max_bits + 1):
        within = within | ((F.shiftright("chain", 1) == start) & _chain_holds(x, start, max_bits))
    return (keyed.join(other, (F.col("chain") == F.col("chain2")) & (F.col("bits") == F.col("bits2"))
                       & (F.col("node") < F.col("node2")) & within & (F.bit_count(x) <= max_bits))
            .select(F.col("node").alias("a"), F.col("node2").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id``, ``fp`` and ``component`` (the smallest id of the group) of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_bits`` or fewer bits; a group
    is everything reachable by links. Equal fingerprints are merged before the search, so
    copies cost one row. Rows with a null id keep a fingerprint and join groups, but never
    name one; a group of such rows alone has a null component.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("node"))
    groups = connected_components(near_links(distinct.where("node is not null"), max_bits))
    named = distinct.join(groups, "node", "left").select(
        F.col("fp").alias("fp2"), F.coalesce("component", "node").alias("component"))
    return prints.join(named, F.col("fp") == F.col("fp2")).select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the largest id. Columns are unchanged.

    The removal of repeated lines leaves such lines in the document with the largest id, so after
    it the copy that stays here is the one that still has them. Rows without an id are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits).where("id is not null")
    kept = groups.groupBy(F.col("component").alias("group")).agg(F.max("id").alias("kept"))
    gone = (groups.join(kept, (F.col("component") == F.col("group")) & (F.col("id") < F.col("kept")))
            .select(F.col("id").alias("_gone_id")).distinct())
    return docs.join(gone, docs[f"`{id_col}`"] == F.col("_gone_id"), "left_anti")
