"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.sources.storage import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats a read and not the work behind it, and several readers of
    one result see the same rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
