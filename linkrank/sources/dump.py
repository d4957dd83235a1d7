"""The dump source: one page of XML per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump(spark: SparkSession, path: str | list[str], format: str | None = None) -> DataFrame:
    """Read a dump as one row per line, `value STRING`, exactly as stored.

    Text is the native format: a file, a folder or a glob, split at line
    feeds and carriage returns (U+2028 and U+0085 stay inside a line).
    A Parquet table with a string column `value` holds the same rows; it is
    chosen with format="parquet" or by a path ending in ".parquet".
    """
    paths = [path] if isinstance(path, str) else list(path)
    fmt = format or (
        "parquet" if all(p.rstrip("/").endswith(".parquet") for p in paths) else "text"
    )
    if fmt == "text":
        return spark.read.text(paths)
    if fmt == "parquet":
        return spark.read.parquet(*paths).select(F.col("value").cast("string").alias("value"))
    raise ValueError(f"unknown dump format {fmt!r}; use 'text' or 'parquet'")


def write_dump(dump: DataFrame, path: str, format: str = "parquet") -> None:
    """Write dump lines as a new table; an existing path is refused."""
    lines = dump.select("value")
    if format == "text":
        lines.write.mode("errorifexists").text(path)
    elif format == "parquet":
        lines.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown dump format {format!r}; use 'text' or 'parquet'")
