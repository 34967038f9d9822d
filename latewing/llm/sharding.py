"""Weighted rendezvous sharding of records, with a gapless position inside each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Each shard draws an exponential number from the hash of (key, shard), divided by its
    weight; the least number wins. A shard's draws do not depend on the other shards, so
    adding one moves only the records that the new shard wins, and every shard gets
    records in proportion to its weight. Records with a null key all win the same shard.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("weights must be positive, one for each shard")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    if len(draws) == 1:
        return F.lit(0)
    return F.least(*draws)["shard"]


def with_slots(records: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order shuffled by ``key``.

    A shard's rows are dealt into hash buckets; each bucket starts where the counts of the
    earlier ones end, so no task sorts a whole shard. Identical rows are counted before they
    are shuffled and take consecutive slots. An empty table gives an empty table.
    """
    cols = records.columns
    rows = records.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"))
    rows = rows.select("row", F.pmod(F.xxhash64(F.lit(17), F.col("row")[key]), F.lit(SLOT_BUCKETS)).alias("bucket"))
    copies = rows.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = rows.groupBy(F.col("row")[shard].alias("s"), F.col("bucket").alias("b")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("s").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_BUCKETS rows for each shard.
    starts = F.broadcast(sizes.select("s", "b", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    inside = (Window.partitionBy("bucket", F.col("row")[shard])
              .orderBy(F.xxhash64(F.col("row")[key]), "row").rowsBetween(Window.unboundedPreceding, -1))
    placed = copies.select("row", "bucket", "n", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before"))
    first = F.col("start") + F.col("before")
    return (placed.join(starts, F.col("row")[shard].eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("row", F.explode(F.sequence(first, first + F.col("n") - 1)).alias("slot"))
            .select("row.*", F.col("slot").alias(slot)))
