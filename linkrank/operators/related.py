"""Titles that are often linked beside each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.order import number_rows
from linkrank.sources.storage import materialize

#: Scores may fall short of the exact ones by less than this.
LEAST_SCORE = 0.001


def related_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """(title, other, score): the k titles most often linked beside each title.

    The score is the chance of reaching `other` from `title` by going to a page
    that links to it and then along one of that page's links, all choices being
    equally likely. Scores are at most 0.001 too low and never too high.

    A page with d links adds at most 1/d to any score, and a score is a mean
    over pages. All pages with more than 1,000 links together thus add less than
    0.001, so their pairs of links, which would grow with the square of a page's
    links, are never formed. Nor are pairs whose other title has too few links
    to reach 0.001 beside a title that is linked from everywhere.
    """
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = materialize(edges.select("src", "dst").join(degrees, "src"))
    # A title's score beside another one is at most its own weight over the other's number of inlinks.
    inlinks = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"), F.sum(1 / F.col("deg")).alias("weight"))
    # Pairs of numbers take far less room than pairs of titles; a smaller number is a smaller title.
    titles = materialize(number_rows(inlinks, [F.asc("dst")], "id"))
    narrow = links.filter(F.col("deg") <= 1 / LEAST_SCORE).join(titles, "dst")
    pages = narrow.groupBy("src").agg(F.collect_list(F.struct("id", "n", "weight")).alias("links"))
    linked = pages.select(F.explode("links").alias("of"), "links", (1 / F.size("links")).alias("share"))
    # The small margin covers the rounding of sums.
    near = F.filter("links", lambda other: (other["id"] != F.col("of.id")) & (other["weight"] * 1.000001 >= LEAST_SCORE * F.col("of.n")))
    pairs = linked.select(F.col("of.id").alias("a"), "share", F.explode(F.transform(near, lambda other: other["id"])).alias("b"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("share"), "b"))
    best = pairs.groupBy("a", "b").agg(F.sum("share").alias("share")).withColumn("place", place).filter(F.col("place") <= int(k))
    names = titles.select(F.col("id").alias("a"), F.col("dst").alias("title"), "n")
    others = titles.select(F.col("id").alias("b"), F.col("dst").alias("other"))
    return best.join(names, "a").join(others, "b").select("title", "other", (F.col("share") / F.col("n")).alias("score"))
