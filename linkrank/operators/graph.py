"""Views of the link graph: pages, vertices, degrees and their summaries.

`pages` is a table of distinct page titles and `edges` an edge table
(src, dst[, pos]) whose sources are pages. Degree views come from one grouped
aggregation over pages and both ends of every edge, so a hub target is
pre-aggregated on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.extract import page_titles


def pages_of(dump: DataFrame) -> DataFrame:
    """(title): distinct trimmed titles of page lines; the empty title counts."""
    return page_titles(dump).select("title").distinct()


def page_count(pages: DataFrame) -> DataFrame:
    """(n_pages): the number of distinct page titles, N."""
    return pages.agg(F.count_distinct("title").cast("bigint").alias("n_pages"))


def adjacency(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, outlinks, n_outlinks) per page, outlinks by pos then dst; [] when dangling."""
    lists = edges.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("pos", "dst"))).getField("dst").alias("outlinks")
    )
    joined = pages.select("title").join(lists, F.col("title") == F.col("src"), "left")
    outlinks = F.coalesce(F.col("outlinks"), F.array().cast("array<string>"))
    return joined.select(
        "title", outlinks.alias("outlinks"), F.size(outlinks).cast("bigint").alias("n_outlinks")
    )


def vertex_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, is_page, in_degree, out_degree) for every page and every edge target."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    rows = (
        pages.select("title", F.lit(True).alias("is_page"), zero.alias("i"), zero.alias("o"))
        .unionByName(edges.select(F.col("src").alias("title"), F.lit(False).alias("is_page"), zero.alias("i"), one.alias("o")))
        .unionByName(edges.select(F.col("dst").alias("title"), F.lit(False).alias("is_page"), one.alias("i"), zero.alias("o")))
    )
    return rows.groupBy("title").agg(
        F.bool_or("is_page").alias("is_page"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
    )


def vertices(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, is_page): pages united with edge targets; false marks a ghost."""
    rows = pages.select("title", F.lit(True).alias("is_page")).unionByName(
        edges.select(F.col("dst").alias("title"), F.lit(False).alias("is_page"))
    )
    return rows.groupBy("title").agg(F.bool_or("is_page").alias("is_page"))


def vertex_count(vertex_table: DataFrame) -> DataFrame:
    """(n_vertices): pages plus ghosts."""
    return vertex_table.agg(F.count(F.lit(1)).cast("bigint").alias("n_vertices"))


def out_degree(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, out_degree) per page, counting every edge row of the page; 0 when dangling."""
    counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    joined = pages.select("title").join(counts, F.col("title") == F.col("src"), "left")
    return joined.select("title", F.coalesce("n", F.lit(0)).cast("bigint").alias("out_degree"))


def in_degree(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title, is_page, in_degree) for every vertex; 0 for pages nobody links to."""
    return vertex_degrees(pages, edges).select("title", "is_page", "in_degree")


def ghost_titles(in_degrees: DataFrame) -> DataFrame:
    """(title, in_degree) of link targets that have no page."""
    return in_degrees.filter(~F.col("is_page")).select("title", "in_degree")


def dangling_pages(out_degrees: DataFrame) -> DataFrame:
    """(title) of pages without outlinks; their rank is dropped every round."""
    return out_degrees.filter(F.col("out_degree") == 0).select("title")


def orphan_pages(in_degrees: DataFrame) -> DataFrame:
    """(title) of pages that no other page links to."""
    return in_degrees.filter(F.col("is_page") & (F.col("in_degree") == 0)).select("title")


def _count_if(cond):
    return F.count_if(cond).cast("bigint")


def graph_summary(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of size and shape figures, from one pass over the vertex degrees."""
    degrees = vertex_degrees(pages, edges)
    page = F.col("is_page")
    return degrees.agg(
        _count_if(page).alias("n_pages"),
        F.count(F.lit(1)).cast("bigint").alias("n_vertices"),
        _count_if(~page).alias("n_ghosts"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("n_edges"),
        _count_if(page & (F.col("out_degree") == 0)).alias("n_dangling_pages"),
        _count_if(page & (F.col("in_degree") == 0)).alias("n_orphan_pages"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )


def duplicate_titles(dump: DataFrame) -> DataFrame:
    """(title, n_lines, n_distinct_lines) for trimmed titles found on two or more page lines."""
    lines = page_titles(dump, keep_value=True).select("title", F.sha2("value", 256).alias("value"))
    grouped = lines.groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("value").cast("bigint").alias("n_distinct_lines"),
    )
    return grouped.filter(F.col("n_lines") >= 2)


def vertex_count_approx(pages: DataFrame, edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(n_vertices_estimate): a HyperLogLog++ estimate of the vertex count.

    rsd is the sketch's relative standard deviation; 0.01 keeps the estimate
    well inside 5 percent. The sketch has a fixed size however many titles.
    """
    titles = pages.select("title").unionByName(edges.select(F.col("dst").alias("title")))
    return titles.agg(
        F.approx_count_distinct("title", rsd).cast("double").alias("n_vertices_estimate")
    )


DEFAULT_PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def in_degree_percentiles(
    in_degrees: DataFrame, percentiles=DEFAULT_PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """(percentile, in_degree): approximate percentiles of in-degree over all vertices.

    percentile_approx keeps a bounded quantile summary per partition and merges
    them; with accuracy 10000 the rank error is at most 1/10000 of the rows.
    """
    ps = [float(p) for p in percentiles]
    for p in ps:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"percentiles must lie in [0, 1], got {p!r}")
    if not ps:
        raise ValueError("give at least one percentile")
    values = in_degrees.agg(
        F.percentile_approx("in_degree", F.array(*[F.lit(p) for p in ps]), accuracy).alias("v")
    )
    pairs = values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"), F.col("v").alias("in_degree"))).alias("pair")
    )
    return pairs.select(
        F.col("pair.percentile").cast("double").alias("percentile"),
        F.col("pair.in_degree").cast("bigint").alias("in_degree"),
    ).filter(F.col("in_degree").isNotNull())
