"""Phrases whose words occur together far more often than apart.

Phrases are counted length by length. A phrase can only be frequent if its first
and its last part are, so each pass over the texts leaves out phrases with a part
that is known to be rare. A bit table of fixed size knows them: a part whose bit
is not set is rare for certain. A fuller table lets more phrases through, and the
counts then leave them out.

Scoring keeps each candidate in two streams, one in the order of its left parts
and one in the order of its right parts. Both meet the counts of all phrases in
sort-merge joins, which walk the sorted streams in lockstep. The same two orders
give the most frequent extension of each phrase to the right and to the left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
#: Bits of the table of possibly frequent phrases, as a power of two (16 MB).
TABLE_BITS = 27
#: Bits that Spark keeps in one bitmap.
_BITMAP_BITS = 1 << 15
#: Different phrases that a task counts before it passes them on.
HELD_PHRASES = 400_000
_HASH_SEED = 42
#: Parts in which the phrases of a language are ranked before the best of all parts meet in one task.
RANKED_PARTS = 64


class BitTable:
    """Which phrases may be frequent; built by Spark from the hashes of those that are."""

    def __init__(self, phrases: DataFrame):
        slot = F.xxhash64("phrase").bitwiseAND((1 << TABLE_BITS) - 1) + 1
        maps = phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
        )
        size = _BITMAP_BITS // 8
        table = bytearray((1 << TABLE_BITS) // 8)
        for row in maps.collect():  # at most 4096 bitmaps of 4 KB
            table[(row["at"] - 1) * size : row["at"] * size] = row["bits"]
        self.bits = bytes(table)

    def may_hold(self, phrase: bytes) -> bool:
        slot = xxhash.xxh64_intdigest(phrase, _HASH_SEED) & (1 << TABLE_BITS) - 1
        return bool(self.bits[slot >> 3] >> (slot & 7) & 1)


def phrases_of(text: bytes, size: int, may_hold: Callable[[bytes], bool] | None) -> Iterator[bytes]:
    """The phrases of `size` words within the pieces of a text whose two parts may be frequent."""
    for piece in _PIECE_END.split(text.lower()):
        words = piece.split()
        if size == 1:
            yield from words
        elif len(words) >= size:
            parts = words if size == 2 else list(map(b" ".join, zip(*(words[i:] for i in range(size - 1)))))
            frequent = list(map(may_hold, parts))
            for at, last in enumerate(words[size - 1 :]):
                if frequent[at] and frequent[at + 1]:
                    yield parts[at] + b" " + last


def _counted(texts: DataFrame, size: int, table: BitTable | None) -> DataFrame:
    """(lang, phrase, n): the occurrences of the phrases of one length."""
    sent = table and texts.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        may_hold = sent.value.may_hold if sent else None

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                columns = [pa.repeat(lang, len(found)), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang.as_py(), Counter()).update(phrases_of(text.as_py(), size, may_hold))
                if sum(map(len, counts.values())) >= HELD_PHRASES:
                    yield from rows()
        yield from rows()

    parts = texts.mapInArrow(count, "lang string, phrase binary, n long")
    return parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases found `least` times, and (lang, total) of all words."""
    words = stored(_counted(texts, 1, None), "word-counts")
    found = words.filter(F.col("n") >= least).withColumn("words", F.lit(1))
    last = found
    for size in range(2, longest + 1):
        counts = _counted(texts, size, BitTable(last.select("phrase")))
        last = stored(counts.filter(F.col("n") >= least).withColumn("words", F.lit(size)), "phrase-counts")
        found = found.unionByName(last)
    return found, words.groupBy("lang").agg(F.sum("n").alias("total"))


def _cut(phrase: Column, words: Column, after: Column) -> tuple[Column, Column]:
    """The first `after` words of a phrase, and the rest."""
    part = lambda count: F.call_function("substring_index", phrase, F.lit(" "), count)
    return part(after), part(after - words)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact for counts below 10^14."""
    number = lambda name: f"CAST({name} AS DECIMAL(14, 0))"
    return F.expr(f"{number(a)} * {number(a)} * CAST(1000000 AS DECIMAL(7, 0)) DIV ({number(left)} * {number(right)})")


def scored_phrases(found: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, k, l, r, score) of every phrase of two words or more, by its weakest cut."""
    counts = found.select("lang", "phrase", "n")
    cuts = found.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    left, right = _cut(F.col("phrase"), F.col("words"), F.col("k"))
    cuts = cuts.select("lang", "phrase", "words", F.col("n").alias("a"), "k", left.alias("left"), right.alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.hint("merge").join(part, ["lang", side])
    weakest = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.*")


def largest_extensions(found: DataFrame) -> DataFrame:
    """(lang, phrase, extended): the count of the most frequent phrase one word longer than a phrase."""
    longer = found.filter("words > 2")
    head = _cut(F.col("phrase"), F.col("words"), F.col("words") - 1)[0]
    tail = _cut(F.col("phrase"), F.col("words"), F.lit(1))[1]
    sides = [longer.select("lang", part.alias("phrase"), "n") for part in (head, tail)]
    return sides[0].unionByName(sides[1]).groupBy("lang", "phrase").agg(F.max("n").alias("extended"))


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, share: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language.

    Letters A-Z count as lower case. Phrases of 2 to `longest` words don't cross
    punctuation or line ends, and are candidates when they occur `least` times.
    A phrase that occurs a times is cut into a left and a right part with l and r
    occurrences; the cut with the lowest floor(1,000,000 * a * a / (l * r))
    counts, and the shorter left part when two are equal. n is the number of
    words of the language. A candidate goes when a longer one around it has
    `share` percent of its occurrences. Order: score, then a, both from the
    highest, then phrase.

    A null lang counts as 'und' and a null text as empty. Repeated rows count as
    often as they occur, a null doc_id does no harm, other columns are ignored,
    and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    found, totals = frequent_phrases(texts, least, longest)
    scored = scored_phrases(found).join(largest_extensions(found).hint("merge"), ["lang", "phrase"], "left")
    whole = scored.filter(F.col("extended").isNull() | (100 * F.col("extended") < share * F.col("a")))
    best = whole.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for groups in (["lang", "part"], ["lang"]):  # the best of a language are among the best of its parts
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        best = best.withColumn("rank", place.cast("long")).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
