"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by the pivots nearest to it, in order. The inverted
file of a pivot holds its place in the order of every vector, or the place
after the last where it is not among the nearest. For a query, the files of its
own pivots give the footrule distance between its order and all others, and
the vectors with the closest orders are compared with the query exactly.

The index is cut into blocks of bounded size. Blocks of queries meet every
block of the index, and the results of the blocks are merged, so the number of
candidates that are compared exactly grows with the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

NEAREST = 20
PIVOTS = 256
#: Pivots that represent a vector.
PLACES = 96
#: Vectors of one block that are compared exactly with a query.
CANDIDATES = 1300
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
_RESULT = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold a null or non-finite entry."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))
    )


def _orders(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The `places` nearest pivots of every vector by angle, nearest first."""
    return np.argsort(-(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ pivots.T, axis=1, kind="stable")[:, :places]


def search_block(
    queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray], pivots: np.ndarray,
    nearest: int = NEAREST, places: int = PLACES, candidates: int = CANDIDATES,
) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, score) of each query's nearest vectors in one block.

    Equal vectors are one entry of the index. It keeps their smallest ids, as
    many as a result can hold besides the query's own.
    """
    ids, vectors = block
    in_order = np.argsort(ids, kind="stable")
    ids, vectors = ids[in_order], vectors[in_order]
    distinct, entry = np.unique(vectors, axis=0, return_inverse=True)
    by_entry = np.argsort(entry.ravel(), kind="stable")
    owners = [part[: nearest + 1] for part in np.split(ids[by_entry], np.cumsum(np.bincount(entry.ravel()))[:-1])]
    places = min(places, len(pivots))
    orders = _orders(distinct, pivots, places)
    posted = np.full((len(pivots), len(distinct)), places, np.int16)
    posted[orders.T, np.arange(len(distinct))] = np.arange(places, dtype=np.int16)[:, None]
    found = []
    for query_id, query, order in zip(queries[0], queries[1], _orders(queries[1], pivots, places)):
        # Twice the larger place is the sum of both places and their difference, so this orders by footrule.
        distance = np.maximum(posted[order], np.arange(places, dtype=np.int16)[:, None]).sum(axis=0, dtype=np.int32)
        best = np.argpartition(distance, candidates)[:candidates] if len(distance) > candidates else np.arange(len(distance))
        scores = distinct[best] @ query
        rows = []
        for i in np.argsort(-scores, kind="stable")[: 2 * nearest + 1]:
            rows += [(-scores[i], int(vec_id)) for vec_id in owners[best[i]] if vec_id != query_id]
        found += [(int(query_id), vec_id, -score) for score, vec_id in sorted(rows)[:nearest]]
    return found


def nearest_vectors(vectors: DataFrame, every: int = 20, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each row whose vec_id `every` divides.

    Nearness is the largest inner product, in double precision. Ranks start at
    1, ties go to the smaller vec_id, and a query is not its own neighbour.

    The pivots are at most 256 distinct vectors of the table, chosen by a hash;
    every usable vector is indexed. Vectors that are null, zero or hold a null
    or non-finite entry take no part, nor do those of another length than most
    vectors have. Rows that repeat a vec_id count once. Other columns are ignored,
    and an empty table gives no rows.
    """
    usable = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    lengths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 0
    usable = usable.filter(F.size("embedding") == width)
    sample = usable.groupBy(F.xxhash64("embedding").alias("h")).agg(F.min("embedding").alias("embedding")).orderBy("h")
    picked = [row["embedding"] for row in sample.limit(PIVOTS).collect()]
    pivots = np.array(picked, float)
    if len(picked):
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    count = usable.count()
    blocks, query_blocks = -(-count // BLOCK_VECTORS) or 1, -(-count // (every * BLOCK_QUERIES)) or 1
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    queries = usable.filter(F.col("vec_id") % every == 0).withColumn("qblock", number(query_blocks)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    index = usable.withColumn("block", number(blocks)).withColumn(
        "qblock", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        sides = [(side["vec_id"].to_numpy(), np.stack(side["embedding"].to_list())) for side in (left, right)]
        return pd.DataFrame(search_block(*sides, pivots, nearest), columns=["query_id", "vec_id", "score"])

    keys = [F.col("block").cast("long"), F.col("qblock").cast("long")]
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, _RESULT)
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
