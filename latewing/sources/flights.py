"""Raw on-time flight sources and their header normalisation.

On-time files come in two header styles: the current one (``FL_DATE``,
``OP_CARRIER``...) and an older one (``FlightDate``, ``Reporting_Airline``...).
Each source is normalised on its own and only then unioned by name, so mixing
styles never misaligns columns.
"""

from __future__ import annotations

import csv
import itertools
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.session import scratch_path
from latewing.sources.tables import read_table

# The headers that can supply each column a flight source must have, best first, in any case.
ACCEPTED_HEADERS = {
    "FL_DATE": ("FL_DATE", "FlightDate"),
    "OP_CARRIER": ("OP_CARRIER", "Reporting_Airline", "IATA_Code_Reporting_Airline", "IATA_Code_Marketing_Airline"),
    "ORIGIN": ("ORIGIN",),
    "DEST": ("DEST",),
    "CRS_DEP_TIME": ("CRS_DEP_TIME", "CRSDepTime"),
    "ARR_DELAY": ("ARR_DELAY", "ArrDelay"),
    "CANCELLED": ("CANCELLED",),
    "DIVERTED": ("DIVERTED",),
    "DISTANCE": ("DISTANCE",),
}
REQUIRED_COLUMNS = tuple(ACCEPTED_HEADERS)

# Columns that identify a raw line; they are never text-cast.
LINE_KEY = ("source_file", "line_no")


def normalized_names(columns: list[str]) -> list[str]:
    """Names after trimming, with white space as ``_`` and the best header for each flight column renamed.

    Spark resolves names without regard to case, so a name that is already taken gets a number.
    """
    bare = ["_".join(c.split()) for c in columns]
    places: dict[str, int] = {}
    for i, name in enumerate(bare):
        if name not in REQUIRED_COLUMNS:
            places.setdefault(name.lower(), i)
    places.update({name.lower(): i for i, name in reversed(list(enumerate(bare))) if name in REQUIRED_COLUMNS})
    chosen = {}
    for column, headers in ACCEPTED_HEADERS.items():
        source = next((places[h.lower()] for h in headers if h.lower() in places), None)
        if source is not None:
            chosen[source] = column
    taken = {c.lower() for c in chosen.values()}
    names = []
    for i, name in enumerate(bare):
        if i not in chosen:
            free = (f"{name}_{n}" if n else name for n in itertools.count())
            name = next(f for f in free if f.lower() not in taken)
            taken.add(name.lower())
        names.append(chosen.get(i, name))
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position to canonical flight names."""
    return df.toDF(*normalized_names(df.columns))


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """``df`` itself, or an error that says which headers would supply each absent column."""
    absent = sorted(set(required).difference(df.columns))
    if absent:
        wanted = "; ".join(f"{c} (from {' or '.join(ACCEPTED_HEADERS.get(c, (c,)))})" for c in absent)
        raise ValueError(f"flight source lacks {wanted}")
    return df


def as_text(df: DataFrame, keep=LINE_KEY) -> DataFrame:
    """Every column but the line key as text, the explicit all-text schema of raw rows."""
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union by name; a column missing from one source is NULL on its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_flight_frames(frames: list[DataFrame]) -> DataFrame:
    """Normalise each raw source, check it, and union them by name."""
    return union_sources([require_columns(normalize_columns(as_text(f))) for f in frames])


def scan_flight_tables(spark: SparkSession, tables_dir: str,
                       names=("flight_records", "flight_records_legacy")) -> DataFrame:
    """The raw flight rows of both stored sources as one all-text table."""
    return scan_flight_frames([read_table(spark, tables_dir, n) for n in names])


def numbered_lines(spark: SparkSession, folder: str, name_pattern: str = "*.[cC][sS][vV]") -> DataFrame:
    """``source_file`` (the path below ``folder``), ``line_no``, ``value`` and the file's ``header`` for every line.

    Large files are read in several splits, whose tasks number their own lines. The lines are
    stored once with these places; counts per split, a few rows a file, then say how many lines
    precede each. Files whose names begin with ``readme``, in any case, are left out.
    """
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern).text(folder)
             .select(F.substring_index(below, f"{root}/", -1).alias("source_file"), F.col("_metadata.file_name").alias("name"),
                     F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), "value")
             .where(~F.lower("name").startswith("readme")).drop("name"))
    stored_at = scratch_path(spark, "csv_lines")
    lines.write.parquet(stored_at)
    stored = spark.read.schema(lines.schema).parquet(stored_at)
    splits = stored.groupBy("source_file", "split").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("value", "place").alias("top"))
    in_file = Window.partitionBy("source_file").orderBy("split")
    before = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = splits.select("source_file", "split", (before - F.col("first") + 1).alias("shift"), F.first("top").over(in_file).alias("header"))
    return stored.join(F.broadcast(starts), ["source_file", "split"]).select(
        "source_file", (F.col("place") + F.col("shift")).alias("line_no"), "value", "header")


def scan_flight_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Read on-time CSV files with mixed header styles into one all-text table.

    Each line is one row, told apart by ``source_file`` and ``line_no`` (the header is line 1). Its
    values are found by its own file's header, normalised, and the header styles are unioned by
    name. Text keeps quotes, commas and edge blanks; empty values are NULL, blank lines no rows.
    """
    lines = numbered_lines(spark, folder)
    headers = sorted(r.header for r in lines.where("line_no = 1").select("header").distinct().collect())
    if not headers:
        raise FileNotFoundError(f"No flight CSV files below {folder}")
    rows = lines.where((F.col("line_no") > 1) & (F.trim("value") != ""))
    frames = []
    for header in headers:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        fields = F.from_csv("value", ", ".join(f"_c{i} string" for i in range(len(names))), {"escape": '"'})
        values = rows.where(F.col("header") == header).select("source_file", "line_no", fields.alias("fields")).select(
            "source_file", "line_no", *[F.nullif(F.col(f"fields._c{i}"), F.lit("")).alias(n) for i, n in enumerate(names)])
        frames.append(require_columns(normalize_columns(values)))
    return union_sources(frames)
