"""Short keys for titles, so that the rounds of a ranking move numbers instead of titles.

A key is a hash of its title. It is computed wherever a title is at hand, so
links get their keys without a join. The titles of a graph are searched for
equal keys first, and another seed is taken if there are any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.sources.storage import materialize


@dataclass
class TitleKeys:
    """names (name, key): every title of a graph with its key; a null title has a null key."""

    names: DataFrame
    seed: int

    def of(self, title: str) -> Column:
        """The key of a title column, under the column's name."""
        return F.when(F.col(title).isNotNull(), F.xxhash64(title, F.lit(self.seed))).alias(title)

    def keyed(self, df: DataFrame, *titles: str) -> DataFrame:
        """The same rows with keys in the given title columns."""
        return df.select(*[self.of(c) if c in titles else F.col(c) for c in df.columns])

    def named(self, values: DataFrame) -> DataFrame:
        """`values` (title, ...) with the titles in place of their keys."""
        others = [c for c in values.columns if c != "title"]
        return values.join(self.names, F.col("title").eqNullSafe(F.col("key"))).select(F.col("name").alias("title"), *others)


def title_keys(titles: DataFrame, seed: int = 0) -> TitleKeys:
    """Keys under which no two of the titles (title) are equal; repeated titles count once."""
    names = materialize(titles.select(F.col("title").alias("name")).distinct())
    while True:
        keys = TitleKeys(names, seed)
        keys.names = names.select("name", keys.of("name").alias("key"))
        if keys.names.groupBy("key").count().filter("count > 1").isEmpty():
            return keys
        seed += 1
