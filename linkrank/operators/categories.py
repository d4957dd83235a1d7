"""Category listings: which pages lead each topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import number_rows, rank_order
from linkrank.sources.storage import materialize

CATEGORY_PREFIX = "Category:"


def category_ranking(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """(category, position, title, rank): the member pages of every category in rank order.

    A page is a member when it links to the category; `edges` holds each
    (src, dst) once. Ranks are those among all vertices.

    All members are sorted together, by category first, and a page's position
    is counted from the first place of its category. A category with a large
    part of all pages is thereby sorted by many tasks.
    """
    members = edges.filter(F.col("dst").startswith(CATEGORY_PREFIX)).select(F.col("dst").alias("category"), "src")
    ranked = members.join(ranks, F.col("src") == F.col("title")).select("category", "title", "rank")
    placed = number_rows(ranked, [F.asc("category"), *rank_order()], "place")
    first = materialize(placed.groupBy("category").agg(F.min("place").alias("first")))
    position = F.col("place") - F.col("first") + F.lit(1)
    return placed.join(first, "category").select("category", position.alias("position"), "title", "rank")
