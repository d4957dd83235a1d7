"""Stored ranking state: the graph and ranks of each round, one folder per round.

Layout: `<base>/iteration=<k>/` holds Parquet rows (title, outlinks, rank) of
round k; round 0 is the unranked graph with rank null. Partition discovery
reads the whole history back as one table with an `iteration` column. A flat
Parquet table that already has an `iteration` column reads the same way.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.sources.storage import list_children, path_exists, set_aside

STATE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("outlinks", T.ArrayType(T.StringType())),
        T.StructField("rank", T.DoubleType()),
        T.StructField("iteration", T.IntegerType()),
    ]
)
_ROUND_FOLDER = re.compile(r"^iteration=(\d+)$")


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """All stored rounds as (title, outlinks, rank, iteration)."""
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(
        "title", "outlinks", "rank", "iteration"
    )


def round_path(base: str, iteration: int) -> str:
    return f"{base.rstrip('/')}/iteration={int(iteration)}"


def write_round(state: DataFrame, base: str, iteration: int) -> str:
    """Write one round's (title, outlinks, rank) to its own folder.

    A complete round is never overwritten. What a broken-off run left of a
    round is set aside first.
    """
    spark, target = state.sparkSession, round_path(base, iteration)
    if path_exists(spark, target) and not path_exists(spark, f"{target}/_SUCCESS"):
        set_aside(spark, target)
    state.select(
        F.col("title").cast("string"),
        F.col("outlinks").cast("array<string>"),
        F.col("rank").cast("double"),
    ).write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return target


def read_round(spark: SparkSession, base: str, iteration: int) -> DataFrame:
    schema = T.StructType(STATE_SCHEMA.fields[:3])
    return spark.read.schema(schema).parquet(round_path(base, iteration))


def has_round_folders(spark: SparkSession, base: str) -> bool:
    """Whether state is stored as one folder per round, complete or not."""
    return any(_ROUND_FOLDER.match(name) for name in list_children(spark, base))


def complete_rounds(spark: SparkSession, base: str) -> list[int]:
    """Round numbers whose folder was fully written (it holds a _SUCCESS marker)."""
    rounds = []
    for name in list_children(spark, base):
        match = _ROUND_FOLDER.match(name)
        if match and path_exists(spark, f"{round_path(base, int(match.group(1)))}/_SUCCESS"):
            rounds.append(int(match.group(1)))
    return sorted(rounds)


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every complete round under base, as one table with its round number."""
    rounds = complete_rounds(spark, base)
    if not rounds:
        return spark.createDataFrame([], STATE_SCHEMA)
    paths = [round_path(base, k) for k in rounds]
    return (
        spark.read.schema(STATE_SCHEMA)
        .option("basePath", base)
        .parquet(*paths)
        .select("title", "outlinks", "rank", "iteration")
    )
