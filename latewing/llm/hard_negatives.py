"""Hard negatives: for an anchor and each of its nearest rows of the same label, near rows of other labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.storage import stored

BLOCK_ROWS = 4096
GROUP = 8  # components that share a subset-sum table
LEAST = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Rows of integers as packed bits, [plane, group of eight components, row]; the last plane is the sign."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % GROUP)))
    planes = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
    bits = [np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)]
    return np.ascontiguousarray(np.stack(bits))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of all 256 subsets of them: [group, subset, anchor]."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    tables = np.zeros((anchors.shape[1] // GROUP, 1 << GROUP, len(anchors)), dtype=np.int64)
    for k in range(GROUP):
        tables[:, 1 << k:2 << k] = tables[:, :1 << k] + anchors[:, k::GROUP].T[:, None, :]
    return tables


def exact_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of every row with every anchor: table lookups by a plane's bytes, shifted and added."""
    total = np.zeros((planes.shape[2], tables.shape[2]), dtype=np.int64)
    for p in range(len(planes) - 1, -1, -1):
        total <<= 1
        found = np.zeros_like(total)
        for table, codes in zip(tables, planes[p]):  # groups that one side lacks would add nothing
            found += table.take(codes, axis=0)
        total += -found if p == len(planes) - 1 else found
    return total


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.asarray(v, dtype=np.int64) for v in vectors]
    out = np.zeros((len(rows), max([1, *map(len, rows)])), dtype=np.int64)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One block of candidates in the order of their ids, as one row of packed bit planes."""
    rows = rows.sort_values("id")
    planes = bit_planes(_matrix(rows["vector"]))
    return pd.DataFrame({"block": [key[0]], "ids": [rows["id"].to_numpy("<i8").tobytes()],
                         "labels": [rows["label"].to_numpy("<i8").tobytes()],
                         "planes": [planes.tobytes()], "n_planes": [len(planes)]})


def _ordered(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, int]:
    """For each anchor (row), rising keys of the allowed candidates: score first, then the lower place."""
    n = len(scores)
    if scores.size and max(int(scores.max()), -int(scores.min())) >= (1 << 62) // n:
        raise ValueError("scores need more than 64 bits; scale the vectors down")
    keys = scores * n + np.arange(n - 1, -1, -1)[:, None]
    return np.sort(np.where(allowed, keys, LEAST).T, axis=1), n


def _scorer(collect: Callable[[pd.Series, np.ndarray, np.ndarray], list[tuple]], columns: list[str],
            same_label: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores pairs of blocks, each anchor against the candidates of its own label or against all others."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                ids, labels = np.frombuffer(pair["ids"], "<i8"), np.frombuffer(pair["labels"], "<i8")
                planes = np.frombuffer(pair["planes"], np.uint8).reshape(pair["n_planes"], -1, len(ids))
                anchors = pd.DataFrame([a if isinstance(a, dict) else a.asDict() for a in pair["anchors"]])
                found = []
                for label, group in anchors.groupby("label"):
                    rows = np.flatnonzero((labels == label) == same_label)
                    if not len(rows):
                        continue
                    scores = exact_scores(subset_sums(_matrix(group["vector"])), planes[:, :, rows])
                    keys, n = _ordered(scores, ids[rows][:, None] != group["id"].to_numpy())
                    for (_, anchor), key in zip(group.iterrows(), keys):
                        found += collect(anchor, key, ids[rows], n)
                yield pd.DataFrame(found, columns=columns)

    return run


def _nearest(key: np.ndarray, ids: np.ndarray, n: int, end: int, most: int, least: int = LEAST + 1) -> list[tuple[int, int]]:
    """(id, score) of the last ``most`` keys before ``end`` that reach ``least``, highest first."""
    return [(int(ids[n - 1 - k % n]), k // n) for k in map(int, key[max(0, end - most):end][::-1]) if k >= least]


def _meet(anchors: DataFrame, packed: DataFrame, blocks: int) -> DataFrame:
    """Each block of anchors beside each block of candidates, spread over tasks by the candidates' block."""
    tasks = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = anchors.groupBy("anchor_block").agg(F.collect_list(F.struct(*[c for c in anchors.columns if c != "anchor_block"])).alias("anchors"))
    to_all = given.select("anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    return packed.repartition(tasks, "block").join(to_all.repartition(tasks, "block"), "block").select(
        "ids", "labels", "planes", "n_planes", "anchors")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the exact inner product of two vectors whose components are ``floor(scale * x)``.
    An anchor (``is_anchor``, a condition on ``id``) has as positives the ``positives`` highest
    scoring other rows of its label. Each gets the ``negatives`` highest scoring rows of other labels
    whose scores lie between ``least_percent`` and ``most_percent`` of the positive's. Equal scores go
    by the lower id. Rows without an id or label, and vectors that are null or hold a null, NaN or
    infinite component take no part; the shorter of two vectors is filled up with zeros. Ids must be
    whole numbers. Candidates that share one count each; anchors that do count once, by their lowest label
    and vector.

    Anchors and candidates meet in blocks of bounded size, each pair of blocks in one task. First all
    anchors meet candidates of their own label, then all others, so every pair is scored once.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(sound & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(f"`{vector_col}`", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    blocks, anchor_blocks = (max(1, -(-n // size)) for n, size in ((found["rows"], BLOCK_ROWS), (found["anchors"], BLOCK_ROWS // 4)))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("long")

    packed = stored(rows.withColumn("block", dealt(blocks)).groupBy("block").applyInPandas(
        _pack, "block long, ids binary, labels binary, planes binary, n_planes int"), "packed")
    anchors = (rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*").withColumn("anchor_block", dealt(anchor_blocks)))

    def take_positives(anchor: pd.Series, key: np.ndarray, ids: np.ndarray, n: int) -> list[tuple]:
        return [(anchor["id"], i, score) for i, score in _nearest(key, ids, n, len(key), positives)]

    near = _meet(anchors, packed, blocks).mapInPandas(
        _scorer(take_positives, ["id", "positive_id", "positive_score"], True), "id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = stored(anchors.join(chosen, "id"), "anchors")

    def take_negatives(anchor: pd.Series, key: np.ndarray, ids: np.ndarray, n: int) -> list[tuple]:
        out = []
        for positive_id, score in {(p["positive_id"], p["positive_score"]) for p in anchor["positives"]}:
            end = int(np.searchsorted(key, (score * most_percent // 100 + 1) * n))
            least = -(-score * least_percent // 100) * n
            out += [(anchor["id"], positive_id, i, score, s) for i, s in _nearest(key, ids, n, end, negatives, least)]
        return out

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    hard = _meet(ready, packed, blocks).mapInPandas(_scorer(take_negatives, names, False), ", ".join(f"{c} long" for c in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
