"""Monthly zip archives of on-time CSV files, read straight from storage.

Each archive is one ``binaryFile`` row; ``mapInPandas`` opens it in the task
and streams every CSV member in chunks of rows, so no archive is ever
unpacked to disk or passed through the driver. Header styles are normalised
per member before rows leave the task.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from latewing.sources.flights import REQUIRED_COLUMNS, normalized_names

RAW_COLUMNS = ("source_file", "line_no") + REQUIRED_COLUMNS
RAW_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS])
CHUNK_ROWS = 100_000


def _archive_rows(batches):
    import pandas as pd

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    base = member.rsplit("/", 1)[-1].lower()
                    if not base.endswith(".csv") or base.startswith("readme"):
                        continue
                    with archive.open(member) as fh:
                        reader = pd.read_csv(io.TextIOWrapper(fh, "utf-8"), dtype=str, keep_default_na=False,
                                             chunksize=CHUNK_ROWS)
                        line = 2
                        for chunk in reader:
                            chunk.columns = normalized_names([str(c) for c in chunk.columns])
                            missing = [c for c in REQUIRED_COLUMNS if c not in chunk.columns]
                            if missing:
                                raise ValueError(f"{path}!{member} lacks columns {missing}")
                            out = chunk[list(REQUIRED_COLUMNS)].replace({"": None})
                            out.insert(0, "line_no", range(line, line + len(chunk)))
                            out.insert(0, "source_file", f"{path}!{member}")
                            line += len(chunk)
                            yield out


def scan_zipped_csvs(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Raw all-text flight rows from every zip archive below ``folder``.

    Empty CSV fields become NULL, as a CSV read without inference gives them.
    """
    archives = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .option("pathGlobFilter", glob).load(folder).select("path", "content"))
    return archives.mapInPandas(_archive_rows, RAW_SCHEMA)
