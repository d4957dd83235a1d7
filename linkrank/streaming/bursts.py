"""Bursts of edits: runs of one page's edits with less than a given gap between them.

The feed is read as a stream. Each batch turns its new edits into spans and adds
them to the table; spans of different batches that are less than the gap apart
are one burst when the table is read. A delayed edit between two bursts therefore
joins them, and batch sizes and the order of arrival change nothing.

Edits that are delivered too late belong to no burst and go to a table of their
own. Whether an edit is late depends on its own two times only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.edits import read_edits_stream
from linkrank.sources.storage import path_exists, set_aside
from linkrank.streaming.feeds import state_on_disk
from linkrank.streaming.upsert import batch_path, compact, read_versions, run_to_end

GAP = dt.timedelta(hours=6)
MAX_DELAY = dt.timedelta(days=7)

BURSTS_SCHEMA = "title string, started_at timestamp, ended_at timestamp, n_edits bigint"
LATE_SCHEMA = "edit_id bigint, title string, edited_at timestamp, received_at timestamp"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def is_late(max_delay: dt.timedelta) -> Column:
    return F.unix_micros("received_at") - F.unix_micros("edited_at") > _micros(max_delay)


def joined_bursts(spans: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Spans (title, started_at, ended_at, n_edits) with those less than `gap` apart made one."""
    order = Window.partitionBy("title").orderBy("started_at", "ended_at", "n_edits")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) >= _micros(gap), F.lit(True))
    burst = F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("burst", burst)
    return numbered.groupBy("title", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_edits").alias("n_edits")
    ).drop("burst")


def edit_spans(edits: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The bursts of a table of distinct edits.

    Edits in one slot of the gap's length are always less than the gap apart.
    Each slot is summed up first, so a page that is edited all the time brings a
    few rows per day to the step that needs them in order.
    """
    slot = F.floor(F.unix_micros("edited_at") / _micros(gap)).alias("slot")
    slots = edits.groupBy("title", slot).agg(
        F.min("edited_at").alias("started_at"), F.max("edited_at").alias("ended_at"), F.count(F.lit(1)).alias("n_edits")
    )
    return joined_bursts(slots.drop("slot"), gap)


def _write_once(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch's folder, unless it is complete. What a broken write left is put aside, as counts must not repeat."""
    spark, target = rows.sparkSession, batch_path(table, batch_id)
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    if path_exists(spark, target):
        set_aside(spark, target)
    rows.write.parquet(target)


def edits_stream_bursts(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    gap: dt.timedelta = GAP,
    max_delay: dt.timedelta = MAX_DELAY,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Keep `table`/bursts and `table`/late up to date as the feed arrives.

    The ids seen so far are kept in the stream's state, so a redelivered edit
    counts once. A later call with the same folders goes on where this one
    stopped; gap and max_delay must then be the same.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_once(edit_spans(batch.filter("NOT late"), gap), f"{table}/bursts", batch_id)
        _write_once(batch.filter("late").drop("late"), f"{table}/late", batch_id)
        batch.unpersist()

    stream = read_edits_stream(spark, feed_path, max_files_per_trigger)
    edits = stream.select("edit_id", "title", "edited_at", "received_at", is_late(max_delay).alias("late"))
    with state_on_disk(spark):
        return run_to_end(edits.dropDuplicates(["edit_id"]).writeStream.foreachBatch(write), checkpoint, until_caught_up)


def read_bursts(spark: SparkSession, table: str, gap: dt.timedelta = GAP) -> DataFrame:
    """(title, started_at, ended_at, n_edits) of all bursts so far, those still open included."""
    return joined_bursts(read_versions(spark, f"{table}/bursts", BURSTS_SCHEMA), gap)


def read_late_edits(spark: SparkSession, table: str) -> DataFrame:
    """(edit_id, title, edited_at, received_at) of the edits that came too late for a burst."""
    return read_versions(spark, f"{table}/late", LATE_SCHEMA)


def compact_bursts(spark: SparkSession, table: str, gap: dt.timedelta = GAP) -> int | None:
    """Fold the bursts of all batches so far into one base, so that reads stay short."""
    return compact(spark, f"{table}/bursts", BURSTS_SCHEMA, lambda spans: joined_bursts(spans, gap))
