"""Exact, seeded rank cuts: draws, stratified splits and folds without a global sort.

Rows are ordered by a seeded 64-bit hash of their identity columns (then the
identity itself). To cut that order at exact ranks per class, rows are
counted per (class, hash bucket) over 4,096 buckets; those counts locate
the bucket holding each cut, and a count per hash within these few buckets
locates the hash at which the order is cut. Both passes read the identity and
class only, and a row's label is then a comparison of its hash.
Only where a cut falls among rows of one hash are these ranked one by one, after
collapsing identical rows into one row with a count, so a group of copies never
lands on one task. Copies that straddle a cut are emitted in chunks of bounded
size. Nothing depends on partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.hashing import seeded_key
from latewing.session import store_rows

_BUCKET_SHIFT = 52          # 2**12 buckets over the signed 64-bit hash; tasks count all of their rows into as many
_COPY_CHUNK = 100_000       # copies regenerated per row of the chunked explode


def _class_expr(class_col: str | None) -> Column:
    return F.col(class_col).cast("string") if class_col else F.lit("")


def label_by_rank_cuts(df: DataFrame, identity: list[str], seed: int,
                       cuts: dict, labels: list, class_col: str | None = None,
                       label_col: str = "_label") -> DataFrame:
    """Give every row the label of the rank interval it falls in, within its class.

    ``cuts`` maps a class value (as text; ``""`` when ``class_col`` is None)
    to ascending rank cut points ``[c1, c2, ...]``; ranks ``< c1`` get
    ``labels[0]``, ``[c1, c2)`` ``labels[1]`` and so on. Ranks follow the seeded
    hash of ``identity``, then ``identity``, then a hash of the whole row. Rows
    equal in every column are copies; they may be split across labels.
    """
    keyed = df.select("*", _class_expr(class_col).alias("_cls"),
                      seeded_key(seed, *identity).alias("_h"))
    # Per class and cut: the hash from which on rows lie after the cut, and whether it does itself.
    thresholds = _cut_hashes(keyed.select("_cls", "_h", F.shiftright("_h", _BUCKET_SHIFT).alias("_bkt")), cuts)
    lab_arr = F.array(*[F.lit(v) for v in labels])
    out_cols = df.columns
    li = F.lit(0)
    # A cut inside the rows of one hash: (class, hash) -> rows before them, which are ranked exactly below.
    boundary: dict[tuple[str, int], int] = {}
    for cls, found in thresholds.items():
        expr = F.lit(0)
        for cut, h, start in found:
            if h is None:
                expr = expr + F.lit(int(cut <= 0))
            else:
                expr = expr + F.when(F.col("_h") >= F.lit(h) if start == cut else F.col("_h") > F.lit(h), 1).otherwise(0)
                if start < cut:
                    boundary[(cls, h)] = start
        li = F.when(F.col("_cls") == F.lit(cls), expr).otherwise(li)
    in_boundary = F.lit(False)
    for (cls, h) in boundary:
        in_boundary = in_boundary | ((F.col("_cls") == F.lit(cls)) & (F.col("_h") == F.lit(h)))
    result = (keyed.filter(~in_boundary)
              .select(*out_cols, F.element_at(lab_arr, li + 1).alias(label_col)))
    if boundary:
        before = F.lit(None).cast("bigint")
        for (cls, h), start in boundary.items():
            before = F.when((F.col("_cls") == F.lit(cls)) & (F.col("_h") == F.lit(h)), F.lit(start)).otherwise(before)
        in_b = keyed.filter(in_boundary).select("*", before.cast("bigint").alias("_lo"), F.xxhash64(*out_cols).alias("_content"))
        # Collapse copies: one row per distinct row with its multiplicity.
        grouped = (in_b.groupBy("_cls", "_lo", "_h", *identity, "_content")
                   .agg(F.count(F.lit(1)).alias("_cnt"), F.first(F.struct(*out_cols)).alias("_row")))
        w = (Window.partitionBy("_cls", "_h").orderBy(*identity, "_content")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = grouped.select("*", (F.col("_lo") + F.sum("_cnt").over(w) - F.col("_cnt")).alias("_start"))
        cut_map = F.create_map(*[x for cls, cs in cuts.items()
                                 for x in (F.lit(cls), (F.array(*[F.lit(int(c)).cast("bigint") for c in cs]) if cs else F.array().cast("array<bigint>")))])
        cls_cuts = F.coalesce(cut_map[F.col("_cls")], F.array().cast("array<bigint>"))
        bounds = F.concat(F.array(F.lit(0).cast("bigint")), cls_cuts.cast("array<bigint>"),
                          F.array(F.lit(2 ** 62).cast("bigint")))
        # Per label: how many of this row's copies fall in [bound_i, bound_i+1).
        pieces = F.transform(
            F.sequence(F.lit(0), F.size(bounds) - 2),
            lambda i: F.struct(
                i.alias("li"),
                F.greatest(F.lit(0).cast("bigint"),
                           F.least(F.col("_start") + F.col("_cnt"), bounds[i + 1])
                           - F.greatest(F.col("_start"), bounds[i])).alias("k")))
        split = (ranked.select("_row", F.explode(pieces).alias("_p"))
                 .filter(F.col("_p.k") > 0)
                 .select("_row", F.col("_p.li").alias("_li"), F.col("_p.k").alias("_k")))
        chunks = (split.select("*", F.explode(F.sequence(
                      F.lit(0).cast("bigint"), F.ceil(F.col("_k") / _COPY_CHUNK) - 1)).alias("_ci"))
                  .select("_row", "_li", "_ci", F.least(F.lit(_COPY_CHUNK).cast("bigint"),
                                                 F.col("_k") - F.col("_ci") * _COPY_CHUNK).alias("_m")))
        copies = (chunks.repartition(F.col("_row"), F.col("_ci"))
                  .select("_row", "_li", F.explode(F.array_repeat(F.lit(1), F.col("_m").cast("int"))).alias("_x")))
        exploded = copies.select(*[F.col(f"_row.{c}").alias(c) for c in out_cols],
                                 F.element_at(lab_arr, F.col("_li") + 1).alias(label_col))
        # Written once, so that reading the result again costs no more than a scan.
        result = result.unionByName(store_rows(exploded, "rows_at_cuts"))
    return result


def _cut_hashes(keys: DataFrame, cuts: dict) -> dict[str, list[tuple[int, int | None, int]]]:
    """Per class: each cut with the hash of the row at that rank and the number of rows of lower hashes.

    Cuts before the first row or after the last one have no such row.
    """
    # One small row per (class, bucket) with data: at most classes x 4,096.
    per_class: dict[str, list[tuple[int, int]]] = {}
    for r in keys.groupBy("_cls", "_bkt").agg(F.count(F.lit(1)).alias("_n")).collect():
        per_class.setdefault(r["_cls"], []).append((r["_bkt"], r["_n"]))
    wanted = []
    for cls, items in per_class.items():
        items.sort()
        starts, acc = [], 0
        for _, n in items:
            starts.append(acc)
            acc += n
        for c in cuts.get(cls, []):
            if 0 < c < acc:
                j = bisect_right(starts, c) - 1
                wanted.append((cls, items[j][0], starts[j], int(c)))
    found = {}
    if wanted:
        places = F.broadcast(keys.sparkSession.createDataFrame(wanted, "_cls string, _bkt bigint, _lo bigint, _cut bigint"))
        w = (Window.partitionBy("_cls", "_bkt").orderBy("_h")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counts = (keys.join(places.select("_cls", "_bkt").distinct(), ["_cls", "_bkt"], "left_semi")
                  .groupBy("_cls", "_bkt", "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .select("*", F.sum("_n").over(w).alias("_end")))
        at = counts.join(places, ["_cls", "_bkt"]).select("_cls", "_cut", "_h", (F.col("_lo") + F.col("_end") - F.col("_n")).alias("_start"),
                                                          (F.col("_lo") + F.col("_end")).alias("_stop"))
        found = {(r["_cls"], r["_cut"]): (r["_h"], r["_start"])
                 for r in at.filter("_start <= _cut and _cut < _stop").collect()}
    return {cls: [(c, *found.get((cls, int(c)), (None, 0))) for c in cuts.get(cls, [])] for cls in per_class}


def apportion(class_counts: dict[str, int], total: int) -> dict[str, int]:
    """Split ``total`` over classes in proportion to their counts (largest remainder)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    exact = {c: total * k / n for c, k in class_counts.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - base[c]), c))
    for c in order[:left]:
        base[c] += 1
    return base


def class_counts(df: DataFrame, class_col: str | None) -> dict[str, int]:
    """Row count per class (as text), from one small aggregate."""
    rows = df.groupBy(_class_expr(class_col).alias("c")).count().collect()
    return {r["c"]: r["count"] for r in rows}


def sample_rows(df: DataFrame, n: int | None, seed: int = 42,
                identity: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash.

    With ``n`` None or at least the row count the whole input is returned.
    Every row has the same chance to be drawn and the draw is independent of
    partitioning.
    """
    if n is None:
        return df
    identity = identity or df.columns
    total = df.count()
    if n >= total:
        return df
    labeled = label_by_rank_cuts(df, identity, seed, {"": [int(n)]}, [1, 0])
    return labeled.filter(F.col("_label") == 1).drop("_label")


def stratified_split(df: DataFrame, label: str, identity: list[str], seed: int = 42,
                     test_share: float = 0.2, tune_share: float = 0.15) -> DataFrame:
    """Label rows 'test', 'tune' or 'train', keeping class shares in each part.

    test holds ceil(test_share * N) rows, tune ceil(tune_share * M) of the M
    remaining, train the rest; each part's class counts follow the largest
    remainder rule.
    """
    counts = class_counts(df, label)
    n = sum(counts.values())
    n_test = math.ceil(round(test_share * n, 9))
    test = apportion(counts, n_test)
    rest = {c: counts[c] - test[c] for c in counts}
    m = n - n_test
    n_tune = math.ceil(round(tune_share * m, 9))
    tune = apportion(rest, n_tune)
    cuts = {c: [test[c], test[c] + tune[c]] for c in counts}
    return label_by_rank_cuts(df, identity, seed, cuts, ["test", "tune", "train"], label, "split")


def fold_assignment(df: DataFrame, label: str, identity: list[str], seed: int = 42,
                    k: int = 3) -> DataFrame:
    """Assign rows to ``k`` folds whose sizes differ by at most one within each class."""
    counts = class_counts(df, label)
    cuts = {}
    for c, n in counts.items():
        sizes = [n // k + (1 if i < n % k else 0) for i in range(k)]
        acc, cs = 0, []
        for s in sizes[:-1]:
            acc += s
            cs.append(acc)
        cuts[c] = cs
    return label_by_rank_cuts(df, identity, seed, cuts, list(range(k)), label, "fold")
