"""Similarity digests of texts: their most improbable byte windows, kept in chained Bloom filters."""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 32
LANES, STEPS = 4096, 512
LEVELS = 1001
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 128, 5
GROUP_CHARS = 4_000_000
MIN_REIGN = 8  # places for which a window must be the most improbable one around

_shares = np.arange(1, WINDOW + 1) / WINDOW
_BITS = np.append(0, np.round(-_shares * np.log2(_shares) * (LEVELS - 1) / np.log2(WINDOW) * 64)).astype(np.int32)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy, from 0 to LEVELS - 1, of the byte counts in each WINDOW of ``data``.

    The data are read in many lanes at once, each of which keeps the counts of its current window.
    """
    n = len(data) - WINDOW + 1
    out = np.empty(-(-n // STEPS) * STEPS, dtype=np.int16)
    padded = np.append(data, np.zeros(len(out) - n, dtype=np.uint8))
    lanes = np.lib.stride_tricks.sliding_window_view(padded, STEPS + WINDOW - 1)[::STEPS]
    for at in range(0, len(lanes), LANES):
        columns = np.ascontiguousarray(lanes[at:at + LANES].T).astype(np.int32)
        k = columns.shape[1]
        columns += np.arange(k, dtype=np.int32) * 256
        counts, total = np.zeros(k * 256, dtype=np.uint8), np.zeros(k, dtype=np.int32)
        result = np.empty((STEPS, k), dtype=np.int16)
        for step in range(STEPS + WINDOW - 1):
            if step >= WINDOW:
                gone = columns[step - WINDOW]
                c = counts[gone]
                counts[gone] = c - 1
                total += _BITS[c - 1] - _BITS[c]
            came = columns[step]
            c = counts[came]
            counts[came] = c + 1
            total += _BITS[c + 1] - _BITS[c]
            if step >= WINDOW - 1:
                result[step - WINDOW + 1] = total >> 6
        out[at * STEPS:(at + k) * STEPS] = result.T.ravel()
    return np.clip(out[:n], 0, LEVELS - 1)


def _grouped(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, in groups that end once they hold GROUP_CHARS, so that long texts need little memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, each long enough for a window, and where each begins."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    parts = [p.ljust(WINDOW, b"\0") if p else p for p in parts]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])


def entropy_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A rank for each entropy level: the fewer windows of all texts have it, the lower."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(LEVELS, dtype=np.int64)
        for rows in batches:
            for group in _grouped(rows["text"]):
                data, _ = _joined(group)
                if len(data):
                    seen += np.bincount(window_entropies(data), minlength=LEVELS)
        yield pd.DataFrame({"level": np.flatnonzero(seen), "n": seen[seen > 0]})

    counted = (docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(count, "level int, n long")
               .groupBy("level").agg(F.sum("n").alias("n")).collect())  # at most LEVELS rows
    totals = np.zeros(LEVELS, dtype=np.int64)
    for level, n in counted:
        totals[level] = n
    return np.argsort(np.argsort(totals, kind="stable"), kind="stable").astype(np.int64)


def _improbable(ranks: np.ndarray) -> np.ndarray:
    """Places of the windows that are the most improbable of WINDOW neighbours at MIN_REIGN places or more."""
    keys = ranks << 32 | np.arange(len(ranks))
    size = 1
    while size < WINDOW and len(keys) > size:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    winners, reigns = np.unique(keys, return_counts=True)
    strong = winners[reigns >= min(MIN_REIGN, reigns.max())]
    return np.sort(strong & 0xFFFFFFFF)


def digest(data: bytes, ranks: np.ndarray) -> str:
    """The text form of the chained filters that hold the chosen windows of ``data``."""
    features = np.array([xxhash.xxh64_intdigest(data[p:p + WINDOW]) for p in _improbable(ranks).tolist()], dtype=np.uint64)
    features = features[np.sort(np.unique(features, return_index=True)[1])]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    link = np.arange(len(features)) // FILTER_FEATURES
    for i in range(FEATURE_BITS):
        filters[link, (features >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def text_digests(texts: Iterable[str | None], rarity: np.ndarray) -> list[str]:
    """The digest of each whole text. Null and empty texts have an empty one, equal texts equal ones."""
    out = []
    for group in _grouped(texts):
        data, starts = _joined(group)
        levels = window_entropies(data) if len(data) else data
        out += [digest(data[a:b].tobytes(), rarity[levels[a:b - WINDOW + 1]]) if b > a else ""
                for a, b in zip(starts.tolist(), starts[1:].tolist())]
    return out


def digests(text: Column, rarity: np.ndarray) -> Column:
    """``text_digests`` of a column."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(text_digests(texts, rarity), dtype=object)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(text)


def likeness(a: str | None, b: str | None) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter chain is held against its best partner in the other: the bits
    that both have, beyond those expected by chance, as a share of the most possible. Filters
    count by the bits they hold. Two empty digests are alike, an empty and another one are not.
    """
    if not a or not b:
        return float(not a and not b)
    x, y = (np.unpackbits(np.frombuffer(b64decode(s), np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32)
            for s in sorted((a, b), key=len))
    nx, ny = x.sum(axis=1), y.sum(axis=1)
    chance, most = np.outer(nx, ny) / FILTER_BITS, np.minimum.outer(nx, ny)
    beyond = (x @ y.T - chance) / np.maximum(most - chance, 1e-6)
    return float(np.clip((beyond.max(axis=1).clip(0, 1) * nx).sum() / nx.sum(), 0, 1))


def digest_likeness(a: Column, b: Column) -> Column:
    """``likeness`` of two digest columns."""
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype=float)

    run.__annotations__ = {"left": pd.Series, "right": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "double")(a, b)
