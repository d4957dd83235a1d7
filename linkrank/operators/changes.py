"""What the edit feed changes in the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import link_edges
from linkrank.operators.edits import winning_edits
from linkrank.operators.extract import dump_links
from linkrank.sources.storage import materialize


def link_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """(src, dst, change): the links that merging the edits into the dump adds or removes.

    change is 'added' or 'removed'; links that are there before and after have
    no row. Links to a deleted page stay, since targets need no page.

    The dump is parsed once. A link of an edited page counts for the old graph
    only, a link of any other page for both, and a link in a winning edit for
    the new one. No page text is shuffled but that of the edits.
    """
    winners = materialize(winning_edits(edits))
    edited = winners.select(F.col("title").alias("src"), F.lit(True).alias("edited"))
    before = link_edges(dump_links(dump)).join(edited, "src", "left").select(
        "src", "dst", F.lit(True).alias("old"), F.col("edited").isNull().alias("new")
    )
    after = link_edges(dump_links(winners.filter(F.col("value").isNotNull()))).select(
        "src", "dst", F.lit(False).alias("old"), F.lit(True).alias("new")
    )
    found = before.unionByName(after).groupBy("src", "dst").agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))
    change = F.when(F.col("new"), F.lit("added")).otherwise(F.lit("removed"))
    return found.filter(F.col("old") != F.col("new")).select("src", "dst", change.alias("change"))
