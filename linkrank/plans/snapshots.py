"""Writing a run's rounds as state folders, with the graph prepared once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.keys import TitleKeys
from linkrank.sources.state import read_round, write_round


class RoundWriter:
    """Materialise each round by writing (title, outlinks, rank) to `<base>/iteration=<k>`.

    The titles and outlinks are hash-partitioned by key, sorted and cached once,
    so every round moves only its keyed ranks to meet them instead of shuffling
    all outlink lists again. The written round is read back as the next round's
    input, which also cuts the lineage.
    """

    def __init__(self, spark: SparkSession, base: str, outlinks: DataFrame, keys: TitleKeys):
        self.spark = spark
        self.base = base
        self.keys = keys
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.outlinks = (
            keys.names.join(outlinks.select(F.col("title").alias("name"), "outlinks"), "name", "left")
            .repartition(partitions, "key")
            .sortWithinPartitions("key")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Filled before the first round: only a materialised cache reports its
        # partitioning to the planner, which then moves the ranks alone.
        self.outlinks.count()

    def __call__(self, k: int, ranks: DataFrame) -> DataFrame:
        state = ranks.join(self.outlinks, F.col("title") == F.col("key"), "left")
        links = F.coalesce("outlinks", F.array().cast("array<string>")).alias("outlinks")
        write_round(state.select(F.col("name").alias("title"), links, "rank"), self.base, k)
        return self.keys.keyed(self.ranks(k), "title")

    def ranks(self, k: int) -> DataFrame:
        """(title, rank) of a written round."""
        return read_round(self.spark, self.base, k).select("title", "rank")

    def release(self) -> None:
        self.outlinks.unpersist()
