"""Global ordering: the final ranking, top-k, and distributed row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index above bit 33 and the
# row's index inside its partition below it.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1

def rank_order() -> list[Column]:
    """Rank descending, then title ascending by code point (Spark compares UTF-8 bytes)."""
    return [F.desc("rank"), F.asc("title")]

def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort globally and number the rows 1, 2, ... in that order.

    The sort is range-partitioned, so no task holds more than its range. Each
    row gets an id made of its sorted partition and its place inside it; the
    sorted rows are checkpointed so the ids stay fixed, one small aggregate
    counts the rows of each partition, and a join with the running start of
    every partition (one row per partition, hence broadcast) turns ids into
    positions. The result keeps the sorted layout: partition i holds the i-th
    range, in order, so writing it produces part files in position order.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), part == F.col("_part"))
    position = F.col("_start") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    columns = [c for c in df.columns]
    return numbered.select(position.cast("bigint").alias(name), *columns)

def ranking(ranks: DataFrame) -> DataFrame:
    """Every ranked vertex with its position: rank descending, then title by code point.

    Ties are kept; nothing is dropped. Columns: position, title, rank.
    """
    return number_rows(ranks.select("title", "rank"), rank_order())

def ranking_top_k(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-ranked vertices, numbered as in `ranking`.

    Planned as a take-ordered: every partition keeps its own k best rows and
    only those reach the final merge, so the work stays bounded by k.
    """
    k = int(k)
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")
    best = ranks.select("title", "rank").orderBy(*rank_order()).limit(k)
    order = Window.orderBy(*rank_order())
    return best.select(
        F.row_number().over(order).cast("bigint").alias("position"), "title", "rank"
    )
