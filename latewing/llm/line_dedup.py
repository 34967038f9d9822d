"""Removal of lines that many documents repeat, decided by hashes and returned as bitmaps."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    lowered = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(lowered)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _version(text: Column) -> Column:
    return F.xxhash64(text)


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each document that loses lines: ``id``, ``version``, ``n_dropped`` and ``dropped``, a bitmap.

    A line whose key has ``min_chars`` code points or more and stands in ``min_docs``
    documents or more stays only in the document with the largest id that holds it (there,
    every occurrence stays). Bit p % 64 of ``dropped[p // 64]`` is set if line p goes; words
    after the last set bit are left out, and documents that lose nothing have no row.

    Every long line is trimmed and hashed once; the hashes are stored with their ids and
    positions, and only these are shuffled. A hash's documents are counted before the shuffle,
    so a line that stands everywhere is one row per task. A line is dropped wrongly only if its
    hash equals that of a repeated line: with 10^10 lines and 10^6 repeated ones, the odds are
    about 1 in 2,000 for the whole corpus. Null texts count as one empty line. Rows that share an
    id are separate documents if their texts differ (``version``, a hash of the text, tells them
    apart), else one.
    """
    line = F.btrim("line", F.lit(BLANKS))
    lines = docs.select(F.col(f"`{id_col}`").alias("id"), _version(F.col(f"`{text_col}`")).alias("version"),
                        F.posexplode(_lines(F.col(f"`{text_col}`"))).alias("pos", "line"))
    hashes = stored(lines.where((F.length("line") >= min_chars) & (F.length(line) >= min_chars))
                    .select("id", "version", "pos", F.xxhash64(line_key(F.col("line"))).alias("hash")), "line-hashes")
    document = F.struct("id", "version")
    repeated = (hashes.select("hash", "id", "version").distinct()
                .groupBy("hash").agg(F.count(F.lit(1)).alias("n_docs"), F.max(document).alias("keeper"))
                .where(F.col("n_docs") >= min_docs).select("hash", "keeper"))
    words = (hashes.join(repeated, "hash").where(document < F.col("keeper"))
             .groupBy("id", "version", F.shiftright("pos", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    packed = words.groupBy("id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set"),
                                                F.max("word").alias("last"), F.sum(F.bit_count("bits")).alias("n_dropped"))
    bitmap = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.col("set")[w], F.lit(0).cast("long")))
    return packed.select("id", "version", F.col("n_dropped").cast("long").alias("n_dropped"), bitmap.alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``text_col`` reduced to the lines that stay, plus ``n_lines`` (before) and ``n_dropped``.

    Other columns are kept. Rows with a null text keep it null.
    """
    bitmaps = repeated_line_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    joined = rows.join(bitmaps, (F.col("row")[id_col] == F.col("id")) & (_version(text) == F.col("version")), "left")
    kept = F.array_join(F.filter(_lines(text), lambda x, i: F.coalesce(
        F.getbit(F.get(F.col("dropped"), F.shiftright(i, 6)), i % 64), F.lit(0)) == 0), "\n")
    cols = [F.col("row")[c].alias(c) if c != text_col else
            F.when(F.col("dropped").isNull(), text).otherwise(kept).alias(c) for c in docs.columns
            if c not in ("n_lines", "n_dropped")]
    return joined.select(*cols, F.size(_lines(text)).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
