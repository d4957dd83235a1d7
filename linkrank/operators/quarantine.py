"""Validation side outputs: input rows set aside with the reason they fail.

Both checks list rows and change no result: unusable dump lines are not pages
anyway, and stored state is checked before a restart reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.patterns import has_title, strip_controls, text_unclosed
from linkrank.sources.storage import materialize

QUARANTINE_SCHEMA = "value string, reason string"


def dump_quarantine(dump: DataFrame) -> DataFrame:
    """(value, reason) for lines that give no usable page.

    'blank': empty once U+0000..U+0020 are removed; 'no_title': no title
    element; 'unclosed_text': a text element that is neither closed nor
    self-closing. The first reason that applies wins.
    """
    value = F.col("value")
    reason = (
        F.when(strip_controls(value) == "", F.lit("blank"))
        .when(~has_title(value), F.lit("no_title"))
        .when(text_unclosed(value), F.lit("unclosed_text"))
    )
    return dump.select("value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _is_bad_rank(rank):
    return F.isnan(rank) | (rank == float("inf")) | (rank == float("-inf")) | (rank <= 0)


def state_quarantine(state: DataFrame) -> DataFrame:
    """(title, iteration, reason) for stored state rows that break its rules.

    Reasons, first match wins: 'repeat' for second and later copies of a row;
    'unset_rank' for a null rank after round 0; 'bad_rank' for NaN, infinite
    or non-positive ranks; 'missing_target' when an outlinks entry has no row
    in the same round (rounds >= 1); 'outlinks_changed' when a title's list
    differs from the one of its earliest round.
    """
    rows = state.select("title", "outlinks", "rank", "iteration")
    copy_no = F.row_number().over(Window.partitionBy("iteration", "title").orderBy(F.lit(1)))
    first_list = F.first("outlinks").over(
        Window.partitionBy("title").orderBy("iteration").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = rows.withColumn("_copy", copy_no).withColumn("_first", first_list)

    # Titles whose list names an entry with no row in the same round. The
    # entries are first reduced to distinct (round, entry) pairs, so a popular
    # target is one row before it meets the table of titles.
    present = rows.select("iteration", F.col("title").alias("entry")).distinct()
    entries = rows.filter(F.col("iteration") >= 1).select(
        "iteration", "title", F.explode("outlinks").alias("entry")
    )
    # Stored, so that the join below can split a missing target that most pages link to.
    missing_entries = materialize(
        entries.select("iteration", "entry").distinct().join(present, ["iteration", "entry"], "left_anti")
    )
    broken = (
        entries.join(missing_entries, ["iteration", "entry"], "left_semi")
        .select("iteration", "title")
        .distinct()
        .withColumn("_missing", F.lit(True))
    )
    flagged = numbered.join(broken, ["iteration", "title"], "left")

    rank = F.col("rank")
    reason = (
        F.when(F.col("_copy") > 1, F.lit("repeat"))
        .when(rank.isNull() & (F.col("iteration") >= 1), F.lit("unset_rank"))
        .when(rank.isNotNull() & _is_bad_rank(rank), F.lit("bad_rank"))
        .when(F.col("_missing").isNotNull(), F.lit("missing_target"))
        .when(F.col("outlinks") != F.col("_first"), F.lit("outlinks_changed"))
    )
    return flagged.select(
        "title", F.col("iteration").cast("int").alias("iteration"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
