"""Every link of the wiki with the time spans in which it stood."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.patterns import (
    body_capture,
    is_page_capture,
    link_mentions,
    raw_target,
    strip_controls,
    title_capture,
)
from linkrank.operators.edges import link_edges
from linkrank.operators.extract import dump_links
from linkrank.sources.storage import materialize

HISTORY_SCHEMA = "src string, dst string, valid_from timestamp, valid_to timestamp"


def page_versions(edits: DataFrame) -> DataFrame:
    """(edit_id, title, number, at, until): the counted edits of every title in order of time.

    Of edits with equal title and time only the greatest edit_id counts. number
    runs 1, 2, ... per title, and until is the time of the title's next edit,
    null for the last one.

    A title may hold a large share of all edits. Its edits are therefore
    numbered hour by hour, and only one row per title and hour is ordered over
    the whole title.
    """
    hour = F.floor(F.unix_seconds("at") / 3600).alias("hour")
    counted = edits.groupBy("title", F.col("edited_at").alias("at")).agg(F.max("edit_id").alias("edit_id"))
    counted = materialize(counted.select("title", "at", "edit_id", hour))
    by_title = Window.partitionBy("title").orderBy("hour")
    hours = counted.groupBy("title", "hour").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).select(
        "title", "hour",
        (F.sum("n").over(by_title.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("earlier"),
        F.lead("first").over(by_title).alias("next_hour"),
    )
    within = Window.partitionBy("title", "hour").orderBy("at")
    placed = counted.withColumn("place", F.row_number().over(within)).withColumn("next", F.lead("at").over(within))
    return placed.join(hours, ["title", "hour"]).select(
        "edit_id", "title", (F.col("earlier") + F.col("place")).alias("number"), "at",
        F.coalesce("next", "next_hour").alias("until"),
    )


def _edit_links(edits: DataFrame) -> DataFrame:
    """(edit_id, dst): every link in the new page text of an edit; none for deletions."""
    raw = title_capture("value")
    lines = edits.filter(F.col("value").isNotNull()).filter(is_page_capture("value", raw))
    mentions = lines.select("edit_id", F.explode(link_mentions(body_capture("value"))).alias("mention"))
    return mentions.select("edit_id", strip_controls(raw_target("mention")).alias("dst"))


def link_history(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """(src, dst, valid_from, valid_to): one row per link and unbroken span of time.

    A title's versions are its page in the dump, then its edits in order of
    edited_at; each stands until the next. valid_from is null for links of the
    dump, and valid_to is null for links that still stand. A deletion ends all
    links of its page. Late and repeated edits change nothing.

    Every version says of its links that they stand from its own time on, and
    that they need confirming at the time of the next version. Where only one of
    the two is said, a span begins or ends. That takes one grouped aggregate
    whose key holds the version, so a link that stands in thousands of versions
    is spread over all tasks.
    """
    versions = materialize(page_versions(edits))
    first = versions.filter("number = 1").select(F.col("title").alias("src"), F.col("at").alias("until"))
    stored = link_edges(dump_links(dump)).join(first, "src", "left").select(
        "src", "dst", F.lit(0).cast("long").alias("number"), F.lit(None).cast("timestamp").alias("at"), "until"
    )
    edited = _edit_links(edits).join(versions, "edit_id").filter("title != dst").select(
        F.col("title").alias("src"), "dst", "number", "at", "until"
    )
    links = stored.unionByName(edited)
    said = links.select("src", "dst", "number", "at", F.lit(True).alias("stands")).unionByName(
        links.filter("until IS NOT NULL").select(
            "src", "dst", (F.col("number") + 1).alias("number"), F.col("until").alias("at"), F.lit(False).alias("stands")
        )
    )
    turns = said.groupBy("src", "dst", "number").agg(
        F.max("at").alias("at"), F.bool_or("stands").alias("stands"), F.bool_and("stands").alias("begins")
    ).filter("begins OR NOT stands")
    following = F.lead("at").over(Window.partitionBy("src", "dst").orderBy("number"))
    return turns.withColumn("valid_to", following).filter("begins").select(
        "src", "dst", F.col("at").alias("valid_from"), "valid_to"
    )


def store_link_history(dump: DataFrame, edits: DataFrame, path: str) -> DataFrame:
    """Write the spans as a new table and return it; an existing path is refused."""
    link_history(dump, edits).write.mode("errorifexists").parquet(path)
    return read_link_history(dump.sparkSession, path)


def read_link_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def links_at(history: DataFrame, moment: dt.datetime | None) -> DataFrame:
    """(src, dst): the link graph at a moment, from the spans alone; None means before the first edit."""
    if moment is None:
        return history.filter("valid_from IS NULL").select("src", "dst")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select("src", "dst")
