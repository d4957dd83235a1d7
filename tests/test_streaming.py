"""Streaming ingest: results equal the batch jobs, whatever the batches and restarts."""

import os

from compare import diff_rows

from linkrank.operators.edits import edits_current_pages, edits_dedup
from linkrank.plans.graphs import dump_graph
from linkrank.sources.dump import read_dump
from linkrank.streaming import feeds


def _split(spark, source, folder, parts, order_by):
    """Write a table as `parts` files, in stored order, to feed a stream file by file."""
    table = spark.read.parquet(source)
    rows = table.collect() if order_by is None else table.orderBy(order_by).collect()
    size = max(1, -(-len(rows) // parts))
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, table.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{i:03d}")
            )
    return folder


def test_stream_graph_equals_adjacency(spark, data_root, scratch):
    source = f"{data_root}/sf0.001/wiki_dump.parquet"
    feed = _split(spark, source, os.path.join(scratch, "feed"), 4, None)
    table, progress = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    feeds.dump_stream_graph(spark, f"{feed}/*", table, progress, format="parquet", max_files_per_trigger=1)
    got = feeds.read_stream_graph(spark, table)
    want = dump_graph(read_dump(spark, source)).adjacency()
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns) is None


def test_compacted_graph_equals_adjacency(spark, data_root, scratch):
    source = f"{data_root}/sf0.001/wiki_dump.parquet"
    feed = _split(spark, source, os.path.join(scratch, "feed"), 4, None)
    table, progress = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    names = sorted(os.listdir(feed))
    for name in names[:2]:
        os.rename(os.path.join(feed, name), os.path.join(partial, name))
    feeds.dump_stream_graph(spark, f"{partial}/*", table, progress, format="parquet", max_files_per_trigger=1)
    feeds.compact_stream_graph(spark, table)
    for name in names[2:]:
        os.rename(os.path.join(feed, name), os.path.join(partial, name))
    feeds.dump_stream_graph(spark, f"{partial}/*", table, progress, format="parquet", max_files_per_trigger=1)
    got = feeds.read_stream_graph(spark, table)
    want = dump_graph(read_dump(spark, source)).adjacency()
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns) is None
