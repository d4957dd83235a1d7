"""From dump lines to pages and resolved link mentions.

Every step is a projection, filter or generator over the dump, so Catalyst
pipelines them into one scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.patterns import (
    body_capture,
    has_title,
    is_page_capture,
    link_mentions as mention_array,
    raw_target,
    strip_controls,
    title_capture,
)


def page_filter(dump: DataFrame) -> DataFrame:
    """Dump lines that carry a title element, even an empty one; value unchanged."""
    return dump.filter(has_title(F.col("value")))


def _titled_lines(dump: DataFrame) -> DataFrame:
    """(value, raw_title) of page lines; the title regex runs once per line."""
    captured = dump.select("value", title_capture(F.col("value")).alias("raw_title"))
    return captured.filter(is_page_capture(F.col("value"), F.col("raw_title")))


def page_titles(dump: DataFrame, keep_value: bool = False) -> DataFrame:
    """(title, raw_title) of every page line: the title capture and its trimmed form."""
    columns = [strip_controls(F.col("raw_title")).alias("title"), "raw_title"]
    if keep_value:
        columns.append("value")
    return _titled_lines(dump).select(*columns)


def page_bodies(dump: DataFrame) -> DataFrame:
    """(title, raw_title, body): body is the first text element's capture, '' when absent."""
    return _titled_lines(dump).select(
        strip_controls(F.col("raw_title")).alias("title"),
        "raw_title",
        body_capture(F.col("value")).alias("body"),
    )


def parsed_pages(dump: DataFrame) -> DataFrame:
    """(title, raw_title, mentions): each page line with the array of its link mentions.

    This is the compact form of a parsed dump: page text is dropped as soon as
    its links are read, so it is the table worth materialising before ranking.
    """
    return page_bodies(dump).select(
        "title", "raw_title", mention_array(F.col("body")).alias("mentions")
    )


def link_mentions(pages: DataFrame, keep_linkless: bool = False) -> DataFrame:
    """(src, raw_title, pos, mention): one row per link occurrence, pos from 0 in text order.

    Accepts either page_bodies output (with `body`) or parsed_pages output
    (with `mentions`). With keep_linkless, a page without links gives one row
    whose pos and mention are null.
    """
    mentions = F.col("mentions") if "mentions" in pages.columns else mention_array(F.col("body"))
    explode = F.posexplode_outer if keep_linkless else F.posexplode
    return pages.select(F.col("title").alias("src"), "raw_title", explode(mentions).alias("pos", "mention"))


def link_targets(mentions: DataFrame) -> DataFrame:
    """Add raw_dst (nested link and piped label cut off) and dst (raw_dst trimmed)."""
    raw = raw_target(F.col("mention"))
    return mentions.select(
        "src", "raw_title", "pos", "mention", raw.alias("raw_dst"), strip_controls(raw).alias("dst")
    )


def link_drop_self(links: DataFrame) -> DataFrame:
    """Drop links whose trimmed target equals the trimmed source title."""
    return links.filter(F.col("dst") != F.col("src"))


def dump_links(dump: DataFrame) -> DataFrame:
    """Resolved link mentions of a dump: link_targets over all page lines."""
    return link_targets(link_mentions(page_bodies(dump)))
