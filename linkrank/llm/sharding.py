"""Contiguous shards of near-equal bytes that keep equal texts together.

Documents fall into units by a hash of their text, so all copies of a text
share one unit. The units, in hash order, are cut into contiguous shards: a
binary search finds the smallest capacity with which a greedy pass needs no
more shards than asked for, and the cuts are made under that capacity.

The number of units is fixed. The search therefore works on one small array
whatever the number of documents, and one unit holds about 1/1600 of a shard's
share when there are 40 shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

UNITS = 1 << 16
ROW_BYTES = 16
#: Parts of a shard in which rows are numbered side by side.
NUMBERING_BLOCKS = 4096


def _fits(units: Column, capacity: Column, shards: int) -> Column:
    """Whether a greedy pass over the unit sizes needs at most `shards` shards."""
    start = F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("fill"))

    def place(state: Column, unit: Column) -> Column:
        full = state["fill"] + unit > capacity
        return F.struct(
            F.when(full, state["n"] + 1).otherwise(state["n"]).alias("n"),
            F.when(full, unit).otherwise(state["fill"] + unit).alias("fill"),
        )

    return F.aggregate(units, start, place, lambda state: state["n"] <= shards)


def smallest_capacity(units: Column, shards: int) -> Column:
    """The smallest shard capacity that fits ordered, indivisible unit sizes.

    The mean is a lower bound, and the mean plus the largest unit always fits.
    """
    total = F.aggregate(units, F.lit(0).cast("long"), lambda a, b: a + b)
    mean = F.ceil(total / F.lit(shards)).cast("long")
    largest = F.array_max(units)
    start = F.struct(F.greatest(mean, largest).alias("low"), (mean + largest).alias("high"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.shiftright(bounds["low"] + bounds["high"], 1)
        return F.when(bounds["low"] >= bounds["high"], bounds).otherwise(
            F.when(
                _fits(units, middle, shards),
                F.struct(bounds["low"].alias("low"), middle.alias("high")),
            ).otherwise(F.struct((middle + 1).alias("low"), bounds["high"].alias("high")))
        )

    steps = F.sequence(F.lit(1), F.lit(62))
    return F.aggregate(steps, start, halve, lambda bounds: bounds["high"])


def shard_cuts(units: Column, capacity: Column, shards: int, even: bool) -> Column:
    """(cuts, largest): the unit positions at which shards 1, 2, ... begin.

    A shard ends when the next unit would exceed the capacity. With `even` it
    also ends at the mean of what is left, so that one very large unit, which
    forces a high capacity, leaves no other shard empty.
    """
    total = F.aggregate(units, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(
        F.array().cast("array<int>").alias("cuts"),
        F.lit(0).alias("at"),
        F.lit(0).cast("long").alias("fill"),
        F.lit(0).cast("long").alias("largest"),
        total.alias("left"),
    )

    def place(state: Column, unit: Column) -> Column:
        over = state["fill"] + unit > capacity
        if even:
            mean = state["left"] / (F.lit(shards) - F.size(state["cuts"]))
            over = over | (state["fill"] + unit / 2 > mean)
        cut = over & (state["fill"] > 0) & (F.size(state["cuts"]) < shards - 1)
        fill = F.when(cut, unit).otherwise(state["fill"] + unit)
        return F.struct(
            F.when(cut, F.array_append(state["cuts"], state["at"])).otherwise(state["cuts"]).alias("cuts"),
            (state["at"] + 1).alias("at"),
            fill.alias("fill"),
            F.greatest(state["largest"], fill).alias("largest"),
            F.when(cut, state["left"] - state["fill"]).otherwise(state["left"]).alias("left"),
        )

    return F.aggregate(
        units, start, place, lambda s: F.struct(s["cuts"].alias("cuts"), s["largest"].alias("largest"))
    )


def _plan_cuts(sizes: DataFrame, shards: int, units: int) -> list[int]:
    """Cut positions for (unit, bytes) rows; at most `shards` - 1 numbers reach the driver."""
    every = sizes.sparkSession.range(units).select(F.col("id").cast("int").alias("unit"), F.lit(0).cast("long").alias("bytes"))
    ordered = (
        sizes.unionByName(every).groupBy("unit").agg(F.sum("bytes").alias("bytes"))
        .agg(F.array_sort(F.collect_list(F.struct("unit", "bytes"))).alias("rows"))
        .select(F.transform("rows", lambda row: row["bytes"]).alias("units"))
    )
    units_column = F.col("units")
    planned = (
        ordered.withColumn("capacity", smallest_capacity(units_column, shards))
        .withColumn("even", shard_cuts(units_column, F.col("capacity"), shards, True))
        .withColumn("greedy", shard_cuts(units_column, F.col("capacity"), shards, False))
    )
    chosen = F.when(F.col("even.largest") <= F.col("capacity"), F.col("even.cuts")).otherwise(F.col("greedy.cuts"))
    return planned.select(chosen.alias("cuts")).first()["cuts"]


def balanced_shards(docs: DataFrame, shards: int = 40, units: int = UNITS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    size is the text's UTF-8 bytes plus 16. Shards 0 to `shards` - 1 have near
    equal total size, equal texts share a shard, and slot numbers the rows of a
    shard from 0 without gaps. A shard exceeds the mean only as far as one
    text's copies force it to.

    A null text counts as empty. Repeated rows are rows of their own. Other
    columns are ignored, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
        ),
        "sizes",
    )
    cuts = _plan_cuts(rows.groupBy("unit").agg(F.sum("size").alias("bytes")), shards, units)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<int>"), lambda cut: cut <= F.col("unit")))
    placed = rows.select(
        "doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERING_BLOCKS)).cast("int").alias("block"),
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("n", F.row_number().over(within))
        .join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("start") + F.col("n") - 1).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
