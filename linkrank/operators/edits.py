"""Folding the edit feed into pages, and merging it into a dump.

The winning edit of a title has the greatest edited_at, then the greatest
edit_id; arrival order plays no part, so a late edit never replaces a newer
one. A winner whose value is null deletes the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.patterns import is_page_capture, strip_controls, title_capture
from linkrank.sources.edits import EDIT_COLUMNS
from linkrank.sources.storage import materialize


def edits_dedup(edits: DataFrame) -> DataFrame:
    """One row per edit_id; rows sharing an edit_id are identical redeliveries."""
    return edits.select(*EDIT_COLUMNS).dropDuplicates(["edit_id"])


def winning_edits(edits: DataFrame) -> DataFrame:
    """(title, edit_id, edited_at, value) of each title's winning edit, deletions included.

    A grouped max over (edited_at, edit_id, value): partial aggregation keeps
    one candidate per title per map task, so a title edited all the time costs
    no more than any other. Redelivered copies need no separate pass, because
    a maximum is not changed by a copy.
    """
    best = edits.groupBy("title").agg(
        F.max(F.struct("edited_at", "edit_id", "value")).alias("w")
    )
    return best.select(
        "title",
        F.col("w.edit_id").alias("edit_id"),
        F.col("w.edited_at").alias("edited_at"),
        F.col("w.value").alias("value"),
    )


def edits_current_pages(edits: DataFrame) -> DataFrame:
    """(title, edit_id, edited_at, value) of every live page after the feed."""
    return winning_edits(edits).filter(F.col("value").isNotNull())


def dump_apply_edits(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """(value): the dump with edited pages replaced, deleted ones dropped and new ones added.

    Every line whose trimmed title is an edited title goes, repeats included;
    untitled and junk lines stay as often as stored.

    The winning edits are stored first. Both sides of the join are then plain
    scans, and adaptive execution can split a title that many lines share.
    """
    winners = materialize(winning_edits(edits))
    captured = dump.select("value", title_capture(F.col("value")).alias("_raw"))
    line_title = F.when(
        is_page_capture(F.col("value"), F.col("_raw")), strip_controls(F.col("_raw"))
    )
    # No trimmed title begins with a control character, so untitled lines match
    # nothing; their keys differ, which spreads them over all tasks.
    spread = F.concat(F.lit("\u0001"), F.xxhash64("value").cast("string"))
    lines = captured.select("value", F.coalesce(line_title, spread).alias("_title"))
    kept = lines.join(
        winners.select(F.col("title").alias("_title")), "_title", "left_anti"
    ).select("value")
    added = winners.filter(F.col("value").isNotNull()).select("value")
    return kept.unionByName(added)


def edits_delivery_lag(edits: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """(day, n_edits, n_late, max_lag_seconds, mean_lag_seconds) per UTC day of edited_at.

    Each edit counts once however often it was delivered. Its lag is
    received_at - edited_at in seconds; it is late when the lag exceeds
    late_after_seconds. The day is taken from epoch seconds, so it does not
    depend on the session's time zone.
    """
    distinct = edits_dedup(edits)
    lag = (F.unix_micros("received_at") - F.unix_micros("edited_at")) / F.lit(1_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("edited_at") / F.lit(86400)).cast("int"))
    rows = distinct.select(day.alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_edits"),
        F.count_if(F.col("lag") > F.lit(float(late_after_seconds))).cast("bigint").alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )
