"""Writing result tables: Parquet between this package's own jobs, gzip CSV for exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text keeps its quotes, line breaks and edge blanks; empty text is quoted, NULL is not.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What empty text is read as before it is put back, as the reader takes a bare empty value for NULL.
_EMPTY_TEXT = "\0"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df``; CSV is gzip-compressed with a header line."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_CSV, compression="gzip").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """The columns of a stored CSV table that ``types`` names, found by header and given those types."""
    rows = spark.read.options(**_CSV, multiLine="true", emptyValue=_EMPTY_TEXT).csv(path)
    return rows.select(*[F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)).cast(t).alias(c)
                         for c, t in types.items() if c in rows.columns])
