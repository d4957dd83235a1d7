"""Estimates within their promised error, and the physical plans we rely on."""

import re

from linkrank import catalog
from linkrank.operators.graph import in_degree
from linkrank.plans.graphs import dump_graph
from linkrank.plans.pagerank import RankEngine
from linkrank.sources.dump import read_dump
from linkrank.sources.storage import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> set[str]:
    """plan_ids of the hash-partitioning exchanges in a plan string."""
    return set(re.findall(r"Exchange hashpartitioning\(.*?\[plan_id=(\d+)\]", plan))


def test_vertex_estimate_within_five_percent(spark, data_root):
    for name in ("sf0.001", "sf0.01", "odd"):
        estimate = catalog.vertex_count_approx(spark, f"{data_root}/{name}").first()[0]
        exact = catalog.vertex_count(spark, f"{data_root}/{name}").first()[0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_in_degree_percentiles_meet_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = catalog.in_degree_percentiles(spark, folder).collect()
    assert [r.percentile for r in got] == [0.5, 0.9, 0.99, 0.999]
    graph = dump_graph(read_dump(spark, catalog.dump_path(folder)))
    degrees = [r.in_degree for r in in_degree(graph.pages, graph.edges).collect()]
    n = len(degrees)
    for row in got:
        at_most = sum(1 for d in degrees if d <= row.in_degree)
        below = sum(1 for d in degrees if d < row.in_degree)
        assert at_most >= (row.percentile - 0.01) * n
        assert below <= (row.percentile + 0.01) * n


def test_rounds_run_in_the_jvm_and_shuffle_only_ranks_and_shares(spark, data_root):
    graph = dump_graph(read_dump(spark, catalog.dump_path(f"{data_root}/sf0.001")))
    engine = RankEngine(graph.rank_graph())
    step = engine.step(engine.initial(["rank"]), [0.15], ["rank"])
    plan = _plan(step)
    built_once = _hash_exchanges(_plan(engine.cold))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Partial sums happen before the shuffle of shares.
    assert plan.count("HashAggregate") >= 2
    # The edge side is read from its cache, already partitioned by source, so
    # the only exchanges are the ranks (for the join) and the shares.
    assert "InMemoryTableScan" in plan and "ShuffledHashJoin" in plan
    assert len(_hash_exchanges(plan) - built_once) == 2


def test_ranking_sort_is_range_partitioned(spark, data_root):
    ranks = catalog.pagerank_fixed(spark, f"{data_root}/sf0.001", rounds=2)
    sort_plan = _plan(ranks.orderBy(*catalog.order.rank_order()))
    assert "rangepartitioning" in sort_plan and "SinglePartition" not in sort_plan
    # Numbering gathers only one count per sorted partition in one place.
    lines = _plan(catalog.order.ranking(ranks)).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(single) == 1 and "_part" in lines[single[0] + 1]
    top = catalog.order.ranking_top_k(ranks, 10)
    assert "TakeOrderedAndProject" in _plan(top)


def test_extraction_reads_one_column_and_pushes_nothing_to_python(spark, data_root):
    edges = catalog.link_edges(spark, f"{data_root}/sf0.001")
    plan = _plan(edges)
    assert "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    scan = catalog.edits_current_pages(spark, f"{data_root}/sf0.001")
    assert "received_at" not in _plan(scan).split("ReadSchema:")[1].split("\n")[0]


def test_delivery_lag_does_not_depend_on_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    utc = sorted(tuple(r) for r in catalog.edits_delivery_lag(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = sorted(tuple(r) for r in catalog.edits_delivery_lag(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local and utc
