"""Streaming ingest of the edit feed and of dump lines.

* `edits_stream_dedup`: every edit exactly once. Streaming deduplication on
  edit_id keeps the ids seen so far in the state store and the Parquet file
  sink commits each batch's files through its own log, so redeliveries and
  restarts add nothing. No watermark: a copy is recognised however late.
* `edits_stream_current_pages`: an upsert table of current pages by title.
  Each batch stores its winning edit per title (deletions as rows with a null
  value); reading keeps each title's overall winner and drops deleted titles.
  Late edits count, since the winner is chosen on edited_at, not on arrival.
* `dump_stream_graph`: an upsert table of adjacency by title. Each batch
  stores, per title, its lines' edges with their first positions; reading
  merges a title's versions into one outlink list.

`compact_current_pages` and `compact_stream_graph` fold the batches written so
far into one base, so reads stay proportional to the table, not its history.

Targets and checkpoints are folders given by the caller; a later call with the
same folders continues where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.edits import winning_edits
from linkrank.operators.extract import link_targets, link_mentions, parsed_pages
from linkrank.sources.edits import EDIT_COLUMNS, EDIT_SCHEMA, read_dump_stream, read_edits_stream
from linkrank.streaming.upsert import batch_writer, compact, read_versions, run_to_end, versions_max

_PAGE_VERSIONS = "title string, edit_id bigint, edited_at timestamp, value string"
_GRAPH_VERSIONS = "title string, links array<struct<pos:int,dst:string>>"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's own choice is put back after."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def edits_stream_dedup(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Append each new edit of the feed to `table` exactly once.

    The ids seen so far live in a RocksDB state store, on the executors' disks
    rather than in their memory; the session's own choice of store is put back.
    """
    stream = read_edits_stream(spark, feed_path, max_files_per_trigger)
    writer = (
        stream.select(*EDIT_COLUMNS)
        .dropDuplicates(["edit_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
    )
    with state_on_disk(spark):
        return run_to_end(writer, checkpoint, until_caught_up)


def read_edits_table(spark: SparkSession, table: str) -> DataFrame:
    """The deduplicated edits, read through the file sink's commit log."""
    return spark.read.schema(EDIT_SCHEMA).parquet(table).select(*EDIT_COLUMNS)


def edits_stream_current_pages(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Keep `table` holding the current version of every page as the feed arrives."""
    stream = read_edits_stream(spark, feed_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_writer(table, winning_edits))
    return run_to_end(writer, checkpoint, until_caught_up)


def _page_winners(versions: DataFrame) -> DataFrame:
    """Per title the winning version, deletions (null value) included."""
    return versions_max(versions, "title", ["edited_at", "edit_id"], ["value"])


def read_current_pages(spark: SparkSession, table: str) -> DataFrame:
    """(title, edit_id, edited_at, value) of live pages in an upsert table of edits."""
    latest = _page_winners(read_versions(spark, table, _PAGE_VERSIONS))
    return latest.filter(F.col("value").isNotNull()).select("title", "edit_id", "edited_at", "value")


def compact_current_pages(spark: SparkSession, table: str) -> int | None:
    """Fold the page table's batches into a base of per-title winners, deletions kept."""
    return compact(spark, table, _PAGE_VERSIONS, _page_winners)


def _title_links(lines: DataFrame) -> DataFrame:
    """(title, links): per title of a batch, its edges as sorted (pos, dst) structs.

    Pages without links, and links to the page itself, go through as rows with
    a null dst, so one parse of the batch gives both the titles and the edges.
    """
    links = link_targets(link_mentions(parsed_pages(lines), keep_linkless=True))
    other = F.when(F.col("dst") != F.col("src"), F.col("dst"))
    edges = links.groupBy(F.col("src").alias("title"), other.alias("dst")).agg(F.min("pos").alias("pos"))
    edge = F.when(F.col("dst").isNotNull(), F.struct("pos", "dst"))
    return edges.groupBy("title").agg(F.sort_array(F.collect_list(edge)).alias("links"))


def dump_stream_graph(
    spark: SparkSession,
    dump_path: str,
    table: str,
    checkpoint: str,
    format: str | None = None,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
):
    """Keep `table` holding the merged adjacency of all dump lines read so far."""
    stream = read_dump_stream(spark, dump_path, format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(batch_writer(table, _title_links))
    return run_to_end(writer, checkpoint, until_caught_up)


def read_stream_graph(spark: SparkSession, table: str) -> DataFrame:
    """(title, outlinks, n_outlinks) merged over every version of each title.

    A target's position is its first position over all of the title's lines;
    outlinks are ordered by that position, then by target.
    """
    merged = _merged_links(read_versions(spark, table, _GRAPH_VERSIONS))
    outlinks = F.col("links").getField("dst")
    return merged.select(
        "title", outlinks.alias("outlinks"), F.size(outlinks).cast("bigint").alias("n_outlinks")
    )


def _merged_links(versions: DataFrame) -> DataFrame:
    """(title, links): one row per title, its targets at their first positions, sorted."""
    titles = versions.select("title").distinct()
    edges = (
        versions.select("title", F.explode("links").alias("l"))
        .groupBy("title", F.col("l.dst").alias("dst"))
        .agg(F.min("l.pos").alias("pos"))
    )
    lists = edges.groupBy("title").agg(F.sort_array(F.collect_list(F.struct("pos", "dst"))).alias("links"))
    empty = F.array().cast("array<struct<pos:int,dst:string>>")
    return titles.join(lists, "title", "left").select("title", F.coalesce("links", empty).alias("links"))


def compact_stream_graph(spark: SparkSession, table: str) -> int | None:
    """Fold the graph table's batches into a base of one merged row per title."""
    return compact(spark, table, _GRAPH_VERSIONS, _merged_links)
