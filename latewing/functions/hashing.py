"""Seeded, partitioning-independent row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns.

    The value depends only on the row's content and the seed, never on the
    partition a row sits in, so draws and splits built on it are reproducible.
    """
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
