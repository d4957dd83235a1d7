"""Ready-made jobs over a folder of wiki tables.

Every function takes (spark, data_dir), where data_dir holds the Parquet tables
`wiki_dump` (value), `page_edits` (edit_id, title, edited_at, received_at,
value) and `rank_state` (title, outlinks, rank, iteration), and returns a
DataFrame. Jobs whose purpose is to write something (a stored graph, round
snapshots, a text ranking, a side table, a streaming target) write it to a
fresh folder under the session's checkpoint directory and return what they
wrote, read back. Parameters take the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import edges as edge_ops
from linkrank.operators import edits as edit_ops
from linkrank.operators import categories, changes, extract, graph as graph_ops, history, order, quarantine, rank, related, repairs
from linkrank.plans import distance, jobs, neighbourhoods, pagerank, state as state_jobs, updates
from linkrank.plans.closeness import closeness as estimate_closeness
from linkrank.plans.communities import link_communities as find_communities
from linkrank.plans.graphs import (
    dump_graph,
    graph_store as store_graph,
    read_graph_store,
    refreshed_graph,
)
from linkrank.plans.search import store_search_index
from linkrank.plans.strong_components import strong_components as find_components
from linkrank.sources.dump import read_dump, write_dump
from linkrank.sources.edits import read_edits
from linkrank.sources.export import (
    parse_delimited,
    parse_tuple,
    ranking_export_tsv as export_tsv,
    ranking_export_tuple as export_tuple,
    read_lines,
)
from linkrank.sources.state import read_state
from linkrank.sources.storage import scratch_path
from linkrank.streaming import bursts, feeds


def dump_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/wiki_dump.parquet"


def edits_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/page_edits.parquet"


def state_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/rank_state.parquet"


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump(spark, dump_path(data_dir))


def _graph(spark: SparkSession, data_dir: str, rule: str = "default"):
    return dump_graph(_dump(spark, data_dir), rule)


# Scans and extraction


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump(spark, dump_path(data_dir))


def page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.page_filter(_dump(spark, data_dir))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.page_titles(_dump(spark, data_dir))


def page_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.page_bodies(_dump(spark, data_dir))


def link_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.link_mentions(extract.page_bodies(_dump(spark, data_dir)))


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.dump_links(_dump(spark, data_dir))


def link_drop_self(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.link_drop_self(extract.dump_links(_dump(spark, data_dir)))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.link_edges(extract.dump_links(_dump(spark, data_dir)))


def link_edges_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.link_edges_raw(extract.dump_links(_dump(spark, data_dir)))


def link_edges_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.link_edges_mixed(extract.dump_links(_dump(spark, data_dir)))


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    side = scratch_path(spark, "dump-quarantine")
    quarantine.dump_quarantine(_dump(spark, data_dir)).write.parquet(side)
    return spark.read.schema(quarantine.QUARANTINE_SCHEMA).parquet(side)


# Graph views


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.page_count(graph_ops.pages_of(_dump(spark, data_dir)))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).adjacency()


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.out_degree(g.pages, g.edges)


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.vertices(g.parsed, g.links())


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.vertex_count(vertices(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.in_degree(g.pages, g.edges)


def ghost_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.ghost_titles(graph_ops.in_degree(g.pages, g.edges))


def link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return repairs.link_repairs(graph_ops.in_degree(g.pages, g.edges))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.dangling_pages(graph_ops.out_degree(g.pages, g.edges))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.orphan_pages(graph_ops.in_degree(g.pages, g.edges))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.graph_summary(g.pages, g.edges)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_ops.duplicate_titles(_dump(spark, data_dir))


def vertex_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.vertex_count_approx(g.parsed, g.links())


def in_degree_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return graph_ops.in_degree_percentiles(graph_ops.in_degree(g.pages, g.edges))


# One round, stage by stage


def _round_k(graph, k: int, alpha: float = 0.15) -> DataFrame:
    return pagerank.pagerank_fixed(graph.rank_graph(), k, alpha)


def rank_init(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = graph_ops.pages_of(_dump(spark, data_dir))
    n = pages.count()
    return rank.rank_init(pages, n)


def rank_contributions(spark: SparkSession, data_dir: str, k: int = 0, alpha: float = 0.15) -> DataFrame:
    return pagerank.round_shares(_graph(spark, data_dir).rank_graph(), k, alpha)[0]


def keep_unlinked(spark: SparkSession, data_dir: str, k: int = 0, alpha: float = 0.15) -> DataFrame:
    shares, pages, _ = pagerank.round_shares(_graph(spark, data_dir).rank_graph(), k, alpha)
    return rank.keep_unlinked(shares, pages)


def rank_inflow(spark: SparkSession, data_dir: str, k: int = 0, alpha: float = 0.15) -> DataFrame:
    return rank.rank_inflow(keep_unlinked(spark, data_dir, k, alpha))


def rank_step(spark: SparkSession, data_dir: str, k: int = 0, alpha: float = 0.15) -> DataFrame:
    shares, pages, n = pagerank.round_shares(_graph(spark, data_dir).rank_graph(), k, alpha)
    return rank.rank_step(rank.rank_inflow(rank.keep_unlinked(shares, pages)), n, alpha)


def node_state(spark: SparkSession, data_dir: str, k: int = 1, alpha: float = 0.15) -> DataFrame:
    g = _graph(spark, data_dir)
    return rank.node_state(_round_k(g, k, alpha), g.adjacency())


def rank_movement(
    spark: SparkSession, data_dir: str, k: int = 1, alpha: float = 0.15, tolerance_pct: float = 0.5
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be >= 1")
    g = _graph(spark, data_dir)
    engine = pagerank.RankEngine(g.rank_graph())
    if engine.n == 0:
        engine.release()
        return spark.createDataFrame([(0, 0)], "n_moved bigint, n_compared bigint")
    old = engine.run(k - 1, [alpha], ["rank"])
    new = engine.run(1, [alpha], ["rank"], start=old, first_round=k)
    engine.release()
    return rank.rank_movement(old, new, tolerance_pct)


# Ranking


def pagerank_fixed(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return pagerank.pagerank_fixed(_graph(spark, data_dir).rank_graph(), rounds, alpha)


def pagerank_converged(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    return pagerank.pagerank_converged(_graph(spark, data_dir).rank_graph(), alpha)


def pagerank_raw_links(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return pagerank.pagerank_fixed(_graph(spark, data_dir, "raw").rank_graph(), rounds, alpha)


def pagerank_mixed_links(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return pagerank.pagerank_fixed(_graph(spark, data_dir, "mixed").rank_graph(), rounds, alpha)


def pagerank_alpha_sweep(
    spark: SparkSession, data_dir: str, alphas=(0.15, 0.5, 0.85), rounds: int = 10
) -> DataFrame:
    return pagerank.pagerank_alpha_sweep(_graph(spark, data_dir).rank_graph(), alphas, rounds)


def rank_trace(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return pagerank.rank_trace(_graph(spark, data_dir).rank_graph(), rounds, alpha)


def variant_rank_comparison(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return jobs.variant_rank_comparison(_dump(spark, data_dir), rounds, alpha)


def rank_rule_divergence_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return jobs.rank_rule_divergence_top(_dump(spark, data_dir), k)


def ranking(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return order.ranking(pagerank_fixed(spark, data_dir, rounds, alpha))


def ranking_top_k(spark: SparkSession, data_dir: str, k: int = 100, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return order.ranking_top_k(pagerank_fixed(spark, data_dir, rounds, alpha), k)


def category_ranking(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    g = _graph(spark, data_dir)
    return categories.category_ranking(g.edges, pagerank.pagerank_fixed(g.rank_graph(), rounds, alpha))


def click_distance(spark: SparkSession, data_dir: str, start: str = "Project:Sandbox") -> DataFrame:
    return distance.click_distance(_graph(spark, data_dir), start)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_components(_graph(spark, data_dir))


def closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_closeness(_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhoods.core_numbers(_graph(spark, data_dir))


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbourhoods.link_clustering(_graph(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_communities(_graph(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return related.related_pages(_graph(spark, data_dir).edges, k)


def search_index(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return store_search_index(_dump(spark, data_dir), scratch_path(spark, "search-index"), rounds, alpha)


def ranking_export_tsv(spark: SparkSession, data_dir: str, sep: str = "\t") -> DataFrame:
    folder = scratch_path(spark, "ranking-tsv")
    export_tsv(ranking(spark, data_dir), folder, sep)
    return parse_delimited(read_lines(spark, folder), sep)


def ranking_export_tuple(spark: SparkSession, data_dir: str, quoted: bool = False) -> DataFrame:
    folder = scratch_path(spark, "ranking-tuple")
    export_tuple(ranking(spark, data_dir), folder, quoted)
    return parse_tuple(read_lines(spark, folder), quoted)


# Whole jobs, stored graphs and snapshots


def dump_to_ranking(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    return jobs.dump_to_ranking(spark, dump_path(data_dir), scratch_path(spark, "ranking"), rounds)


def dump_to_ranking_converged(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    return jobs.dump_to_ranking_converged(
        spark, dump_path(data_dir), scratch_path(spark, "ranking-converged"), alpha
    )


def graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "graph")
    store_graph(_dump(spark, data_dir), folder)
    return read_graph_store(spark, folder)


def rank_snapshots(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return jobs.rank_snapshots(spark, _dump(spark, data_dir), scratch_path(spark, "snapshots"), rounds, alpha)


def snapshot_resume_round_trip(
    spark: SparkSession, data_dir: str, a: int = 4, b: int = 6, alpha: float = 0.15
) -> DataFrame:
    base = scratch_path(spark, "round-trip")
    return jobs.snapshot_resume_round_trip(spark, _dump(spark, data_dir), base, a, b, alpha)


# Stored state


def rank_resume(spark: SparkSession, data_dir: str, rounds: int = 1, alpha: float = 0.15) -> DataFrame:
    return state_jobs.rank_resume(spark, state_path(data_dir), scratch_path(spark, "resume"), rounds, alpha)


def rank_resume_converged(spark: SparkSession, data_dir: str, alpha: float = 0.15) -> DataFrame:
    return state_jobs.rank_resume_converged(spark, state_path(data_dir), scratch_path(spark, "resume"), alpha)


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_jobs.state_ranking(spark, state_path(data_dir), scratch_path(spark, "state-ranking"))


def state_pagerank_fixed(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return state_jobs.state_pagerank_fixed(spark, state_path(data_dir), rounds, alpha)


def state_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_jobs.state_movement(read_state(spark, state_path(data_dir)))


def state_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    side = scratch_path(spark, "state-quarantine")
    quarantine.state_quarantine(read_state(spark, state_path(data_dir))).write.parquet(side)
    return spark.read.schema("title string, iteration int, reason string").parquet(side)


# The edit feed


def edits_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_ops.edits_dedup(read_edits(spark, edits_path(data_dir)))


def edits_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_ops.edits_current_pages(read_edits(spark, edits_path(data_dir)))


def edits_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return edit_ops.edits_delivery_lag(read_edits(spark, edits_path(data_dir)))


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.link_changes(_dump(spark, data_dir), read_edits(spark, edits_path(data_dir)))


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    edits = read_edits(spark, edits_path(data_dir))
    return history.store_link_history(_dump(spark, data_dir), edits, scratch_path(spark, "link-history"))


def dump_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = edit_ops.dump_apply_edits(_dump(spark, data_dir), read_edits(spark, edits_path(data_dir)))
    folder = scratch_path(spark, "merged-dump")
    write_dump(merged, folder)
    return read_dump(spark, folder, format="parquet")


def refreshed_ranking(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    merged = refreshed_graph(_graph(spark, data_dir), read_edits(spark, edits_path(data_dir)))
    return order.ranking(pagerank.pagerank_fixed(merged.rank_graph(), rounds, alpha))


def ranking_edit_impact(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 0.15) -> DataFrame:
    return jobs.ranking_edit_impact(_dump(spark, data_dir), read_edits(spark, edits_path(data_dir)), rounds, alpha)


def ranking_update(spark: SparkSession, data_dir: str, alpha: float = 0.15) -> DataFrame:
    edits = read_edits(spark, edits_path(data_dir))
    return updates.ranking_update(_dump(spark, data_dir), edits, scratch_path(spark, "ranking-update"), alpha)


def edits_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    table = scratch_path(spark, "edits-table")
    feeds.edits_stream_dedup(spark, edits_path(data_dir), table, scratch_path(spark, "edits-progress"))
    return feeds.read_edits_table(spark, table)


def edits_stream_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    table = scratch_path(spark, "pages-table")
    feeds.edits_stream_current_pages(spark, edits_path(data_dir), table, scratch_path(spark, "pages-progress"))
    return feeds.read_current_pages(spark, table)


def edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    table = scratch_path(spark, "edit-bursts")
    bursts.edits_stream_bursts(spark, edits_path(data_dir), table, scratch_path(spark, "bursts-progress"))
    return bursts.read_bursts(spark, table)


def dump_stream_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    table = scratch_path(spark, "graph-table")
    feeds.dump_stream_graph(spark, dump_path(data_dir), table, scratch_path(spark, "graph-progress"))
    return feeds.read_stream_graph(spark, table)
