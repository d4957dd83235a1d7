"""Linking similar shingle sets that share a bucket.

Every set of a bucket is first compared with the bucket's smallest id, and
linked sets form groups. While many pairs of one bucket are still in different
groups, each bucket picks another leader, and the sets outside its group are
compared with it, as long as that halves the open pairs. At last the remaining pairs across groups are compared. No
link between groups is lost, while a large group of near copies costs a few
comparisons per member and bucket.

Where a bucket still has many pairs across groups, its sets are paired by their
rarest shingles instead. Two sets that are similar enough can't differ in all of
them, so no link is lost, and sets that share little more than a common template
never meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.components import components
from linkrank.llm.tables import stored


#: Pairs across groups, per row of a bucket, that are compared without a further round of leaders.
PAIRS_PER_ROW = 2


def _similar(percent: int) -> Callable[[str, str], Column]:
    """Whether two sets, as sorted 64-bit hashes, have an intersection of `percent` percent of their union."""

    @F.pandas_udf(T.BooleanType())
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            union = len(np.union1d(a, b))
            found.append(100 * (len(a) + len(b) - union) >= percent * union)
        return pd.Series(found, dtype=bool)

    return compare


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(right, "b").join(left, "a")
    return both.filter(_similar(percent)("left", "right")).select("a", "b")


def _size_allows(a: str, b: str, percent: int) -> Column:
    """Sets whose sizes differ by more than this can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, id, n, component) of the buckets whose sets are in more than one group."""
    named = stored(
        members.join(groups, F.col("id") == F.col("node"), "left")
        .select("bucket", "id", "n", F.coalesce("component", "id").alias("component")),
        "bucket-groups",
    )
    split = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return named.join(stored(split.filter("low < high").select("bucket"), "split-buckets"), "bucket", "left_semi")


def _crossings(apart: DataFrame) -> DataFrame:
    """(bucket, rows, pairs): the rows of each bucket, and its pairs that are in different groups."""
    sizes = apart.groupBy("bucket", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    buckets = sizes.groupBy("bucket").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("inner"))
    return buckets.select("bucket", "rows", ((F.col("rows") * F.col("rows") - F.col("inner")) / 2).alias("pairs"))


def _crossing_pairs(apart: DataFrame) -> tuple[int, int]:
    """The rows of all buckets together, and their pairs across groups."""
    rows, pairs = _crossings(apart).agg(F.sum("rows"), F.sum("pairs")).first()
    return int(rows or 0), int(pairs or 0)


def _pairs_in_buckets(apart: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs across groups of every bucket."""
    other = apart.select("bucket", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"))
    pairs = apart.withColumnRenamed("id", "a").join(other, "bucket").filter("a < b AND component != cb")
    return pairs.filter(_size_allows("n", "nb", percent)).select("a", "b")


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, shingles in enumerate(batch["shingles"]):
            found = np.frombuffer(shingles.as_py(), np.int64)
            ids, groups = (pa.repeat(batch[name][at], len(found)) for name in ("id", "component"))
            yield pa.RecordBatch.from_arrays([ids, groups, pa.array(found)], names=["id", "component", "shingle"])


def _pairs_by_rarest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs across groups that may be similar enough, found by their rarest shingles.

    Let all sets be sorted by how rare a shingle is. If the smaller of two sets
    has none of its first n - ceil(2p/(100+p) n) + 1 shingles among the first
    m - ceil(p/100 m) + 1 of the larger one, their similarity is below p percent.
    And what follows the first shingle they share must be enough for the rest of
    what they have to share.
    """
    single = members.join(sets, "id").select("id", "component", "shingles").mapInArrow(
        _single_shingles, "id long, component long, shingle long"
    )
    single = stored(single, "single-shingles")
    shared = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    own = Window.partitionBy("id")
    size = members.select("id", "n")
    # Shingles of one set only come first and meet nothing, so they are only counted.
    ranked = single.join(shared, "shingle").join(size, "id").withColumn(
        "place", F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "shingle"))
    )
    ranked = stored(ranked.filter(F.expr(f"place <= n - ({percent} * n + 99) DIV 100 + 1")), "rarest-shingles")
    small = ranked.filter(F.expr(f"place <= n - (2 * {percent} * n + 99 + {percent}) DIV (100 + {percent}) + 1"))
    small = small.select("shingle", F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"), F.col("place").alias("pa"))
    pairs = small.join(ranked.withColumnRenamed("id", "b"), "shingle").filter("component != ca AND (na < n OR na = n AND a < b)")
    enough = F.expr(f"1 + least(na - pa, n - place) >= ({percent} * (na + n) + 99 + {percent}) DIV (100 + {percent})")
    return pairs.filter(enough).filter(_size_allows("na", "n", percent)).select("a", "b")


def linked_groups(members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component) of every id that is linked with another one.

    `members` has a row (bucket, id, n) per bucket of a set, with the set's size
    n. `sets_of` gives (id, shingles) for a table of wanted ids; it is asked
    only for sets that share a bucket.
    """
    first = members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("first"), F.max("id").alias("last"))
    first = stored(
        first.filter("first.id < last").select("bucket", F.col("first.id").alias("a"), F.col("first.n").alias("na")), "buckets"
    )
    shared = stored(members.join(first, "bucket").select("bucket", "id", "n", "a", "na"), "bucket-members")
    sets = stored(sets_of(shared.select("id").distinct()), "shingles")
    pairs = shared.filter((F.col("a") != F.col("id")) & _size_allows("na", "n", percent)).select("a", F.col("id").alias("b"))
    links = stored(_confirmed(pairs.distinct(), sets, percent), "pairs")
    members, round_, before = shared.select("bucket", "id", "n"), 0, math.inf
    while True:
        groups = stored(components(links), "groups")
        apart = stored(_apart(members, groups), "apart")
        rows, crossing = _crossing_pairs(apart)
        if crossing <= PAIRS_PER_ROW * rows or crossing > before / 2:
            break
        round_, before = round_ + 1, crossing
        leader = F.min_by(F.struct("id", "n", "component"), F.xxhash64("id", F.lit(round_)))
        leaders = stored(apart.groupBy("bucket").agg(leader.alias("leader")), "leaders")
        pairs = apart.join(leaders, "bucket").filter("component != leader.component").filter(
            _size_allows("n", "leader.n", percent)
        )
        pairs = pairs.select(F.col("leader.id").alias("a"), F.col("id").alias("b")).distinct()
        found = stored(_confirmed(pairs, sets, percent), "pairs")
        if found.isEmpty():
            break
        links = links.unionByName(found)
    crowded = stored(_crossings(apart).filter(F.col("pairs") > PAIRS_PER_ROW * F.col("rows")).select("bucket"), "crowded-buckets")
    rest = _pairs_in_buckets(apart.join(crowded, "bucket", "left_anti"), percent)
    if not crowded.isEmpty():
        many = stored(apart.join(crowded, "bucket", "left_semi").select("id", "n", "component").distinct(), "crowded-sets")
        rest = rest.unionByName(_pairs_by_rarest(many, sets, percent))
    rest = rest.distinct()
    found = stored(_confirmed(rest, sets, percent), "pairs")
    return groups if found.isEmpty() else components(links.unionByName(found))
