"""Text sinks for the ordered ranking, and the reader that checks them.

Two line layouts are written:

* delimited: `title<sep>rank`, one tab by default; two tabs give the layout of
  a MapReduce sort job whose key still ends with the previous job's tab;
* tuple: `(title,rank)`, or `('title', rank)` when quoted, the layout of a
  Spark job that saves a list of pairs.

Ranks are written with Spark's double-to-string cast, which parses back to the
same double. Titles are written as they are, without escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.order import number_rows
from linkrank.sources.storage import refuse_existing


def _rank_text() -> Column:
    return F.col("rank").cast("string")


def delimited_line(sep: str = "\t") -> Column:
    return F.concat(F.col("title"), F.lit(sep), _rank_text())


def tuple_line(quoted: bool = False) -> Column:
    if quoted:
        return F.concat(F.lit("('"), F.col("title"), F.lit("', "), _rank_text(), F.lit(")"))
    return F.concat(F.lit("("), F.col("title"), F.lit(","), _rank_text(), F.lit(")"))


def write_lines(spark: SparkSession, ordered: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row, keeping the row layout of `ordered`.

    `ordered` must already be laid out in output order across its partitions,
    as `number_rows` and `ranking` return it; part files then follow that order
    by name. An existing path is refused before anything is written.
    """
    refuse_existing(spark, path)
    ordered.select(line.alias("value")).write.mode("errorifexists").text(path)


def ranking_export_tsv(ranking: DataFrame, path: str, sep: str = "\t") -> None:
    """Write `title<sep>rank` lines in ranking order."""
    if not sep:
        raise ValueError("sep must not be empty")
    write_lines(ranking.sparkSession, ranking, delimited_line(sep), path)


def ranking_export_tuple(ranking: DataFrame, path: str, quoted: bool = False) -> None:
    """Write `(title,rank)` lines, or `('title', rank)` lines, in ranking order."""
    write_lines(ranking.sparkSession, ranking, tuple_line(quoted), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as (line_no, value), part files in name order.

    Each line keeps the file it came from, the start of its file split and its
    place in the scan; sorting on those three restores file order without
    funnelling the folder through one task.
    """
    scanned = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = number_rows(scanned, [F.col("_file"), F.col("_block"), F.col("_seq")], "line_no")
    return numbered.select("line_no", "value")


def _split_last(text: Column, sep: str) -> tuple[Column, Column]:
    tail = F.substring_index(text, sep, -1)
    head = F.left(text, F.length(text) - F.length(tail) - F.lit(len(sep)))
    return head, tail


def parse_delimited(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """(line_no, value) -> (line_no, title, rank): title before the last sep."""
    title, rank = _split_last(F.col("value"), sep)
    return lines.select("line_no", title.alias("title"), rank.cast("double").alias("rank"))


def parse_tuple(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """(line_no, value) -> (line_no, title, rank) for tuple-style lines."""
    opening, sep = ("('", "', ") if quoted else ("(", ",")
    inner = F.expr(f"substring(value, {len(opening) + 1}, length(value) - {len(opening) + 1})")
    title, rank = _split_last(inner, sep)
    return lines.select("line_no", title.alias("title"), rank.cast("double").alias("rank"))
