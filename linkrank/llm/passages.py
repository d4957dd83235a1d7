"""Finding passages that repeat across documents, and removing their copies.

Places where two documents may share a passage are found by seeds: windows of
10 words, chosen by their hashes so that every run of 20 words holds one and
equal runs hold the same ones. Each place is compared with the first one of the
same seed, and what no copy covers then with the first place that has 20 words in
common with it. The match is followed word by word in both directions, across
changed, added and missing words, to the ends of the passage. Length and
similarity are judged on the whole passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tables import stored
from linkrank.llm.words import window_hashes, word_hashes, word_list

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Shorter repeats, such as a licence line or a common sentence, are left alone.
LEAST_RUN = 20
SEED_WORDS = 10
#: Of so many windows in a row at least one is a seed, so that no run of LEAST_RUN words is without one.
SEED_CHOICE = LEAST_RUN - SEED_WORDS + 1
#: A match goes on after at most so many changed words in a row.
MOST_CHANGED = 12
#: Places of two texts that are further apart are compared on their own, so that long texts are not moved whole.
FAR_WORDS = 4096


def _word_starts(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))


def seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(word position, hash) of a text's seeds; texts under LEAST_RUN words have none."""
    hashes = word_hashes(word_list(text))
    if len(hashes) < LEAST_RUN:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    windows = window_hashes(hashes, SEED_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(windows, SEED_CHOICE).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    # Where one word repeats without end, all windows are equal, and one in SEED_CHOICE is enough.
    begins = np.concatenate([[True], (np.diff(at) > 1) | (windows[at[1:]] != windows[at[:-1]])])
    at = at[(at - at[begins][np.cumsum(begins) - 1]) % SEED_CHOICE == 0]
    return at, windows[at].view(np.int64)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found = [seeds(text.as_py()) for text in part["text"]]
            ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _ in found])))
            at, hashes = (np.concatenate([f[i] for f in found]) for i in range(2))
            yield pa.RecordBatch.from_arrays([ids, pa.array(at, pa.int32()), pa.array(hashes, pa.int64())], names=["doc_id", "at", "seed"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of LEAST_RUN words around the given places, as rows like those of seeds."""
    for batch in batches:
        for doc_id, packed, places in zip(*(batch[name] for name in ("doc_id", "packed", "places"))):
            hashes = word_hashes(_unpacked(packed.as_py()).split())
            starts = np.unique(np.add.outer(np.array(places.as_py()), np.arange(SEED_WORDS - LEAST_RUN, 1)))
            starts = starts[(starts >= 0) & (starts <= len(hashes) - LEAST_RUN)]
            found = window_hashes(hashes, LEAST_RUN)[starts] if len(starts) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(doc_id, len(starts)), pa.array(starts, pa.int32()), pa.array(found.view(np.int64))], names=["doc_id", "at", "seed"]
            )


def _packed(data: bytes) -> bytes:
    return zlib.compress(data, 1)


def _unpacked(data: bytes) -> bytes:
    return zlib.decompress(data)


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [_packed(text.as_py().encode("utf-8", "surrogatepass")) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted parts of texts, from word lo to word hi, and the byte offset where each begins."""
    schema = pa.schema([("doc_id", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32()), ("begin", pa.int32()), ("part", pa.binary())])
    for batch in batches:
        for doc_id, packed, wanted in zip(*(batch[name] for name in ("doc_id", "packed", "wanted"))):
            data = _unpacked(packed.as_py())
            starts = np.append(_word_starts(data), len(data))
            places = [(p["lo"], p["hi"]) for p in wanted.as_py()]
            for at in range(0, len(places), 200):
                rows = []
                for lo, hi in places[at : at + 200]:
                    begin, end = (int(starts[min(max(word, 0), len(starts) - 1)]) for word in (lo, hi))
                    rows.append((doc_id.as_py(), lo, hi, begin, _packed(data[begin:end])))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _onward(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """(start in a, start in b, words) of the equal runs from the beginning of both on."""
    i = j = 0
    runs = []
    while True:
        both = min(len(a) - i, len(b) - j)
        differ = a[i : i + both] != b[j : j + both]
        count = int(differ.argmax()) if differ.any() else both
        runs.append((i, j, count))
        i, j = i + count, j + count
        reach = MOST_CHANGED + SHINGLE_WORDS
        near_a, near_b = a[i : i + reach].tolist(), b[j : j + reach].tolist()
        later = {tuple(near_b[q : q + SHINGLE_WORDS]): q for q in reversed(range(len(near_b) - SHINGLE_WORDS + 1))}
        again = [
            (p + later[key], p, later[key]) for p in range(len(near_a) - SHINGLE_WORDS + 1)
            if (key := tuple(near_a[p : p + SHINGLE_WORDS])) in later
        ]
        if not again:
            return runs
        _, p, q = min(again)
        i, j = i + p, j + q


def common_passages(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int, int]]:
    """(start, end in a, start, end in b) of the similar passages around a seed at word i of a and j of b.

    Similar passages have 80 percent of their five-word windows in common. None
    that is reported lies inside another one.
    """
    before = [(i - p - n, j - q - n, n) for p, q, n in reversed(_onward(a[:i][::-1], b[:j][::-1]))]
    after = [(i + p, j + q, n) for p, q, n in _onward(a[i:], b[j:])]
    # The runs that meet at the seed are one.
    left, right = before.pop(), after.pop(0)
    runs = np.array([*before, (left[0], left[1], left[2] + right[2]), *after])
    begin, end = runs[:, :2], runs[:, :2] + runs[:, 2:]
    shared = np.cumsum(runs[:, 2] - SHINGLE_WORDS + 1)
    # shared / (all - shared) >= percent / 100, as a sum over runs
    gain, cost = 100 + SIMILAR_PERCENT, SIMILAR_PERCENT
    at_end = gain * shared - cost * end.sum(axis=1)
    at_begin = gain * (shared - runs[:, 2] + SHINGLE_WORDS - 1) - cost * (begin.sum(axis=1) + 2 * (SHINGLE_WORDS - 1))
    found, last = [], -1
    for s in range(len(runs)):
        e = s + int(np.flatnonzero(at_end[s:] >= at_begin[s])[-1])
        if e > last and end[e, 0] - begin[s, 0] >= LEAST_RUN:
            found.append((int(begin[s, 0]), int(end[e, 0]), int(begin[s, 1]), int(end[e, 1])))
            last = e
    return found


_FOUND = "doc_id long, lo int, hi int, start int, end int, doc0 long, lo0 int, hi0 int, start0 int, end0 int"


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), *[pa.int32()] * 4, pa.int64(), *[pa.int32()] * 4]
    names = [field.split()[0] for field in _FOUND.split(", ")]

    def words_and_starts(part: bytes, begin: int) -> tuple[np.ndarray, np.ndarray]:
        data = _unpacked(part)
        return word_hashes(data.split()), begin + np.append(_word_starts(data), len(data))

    for batch in batches:
        columns = [batch[name] for name in ("doc_id", "doc0", "places", "lo", "lo0", "part", "begin", "part0", "begin0")]
        for row in zip(*columns):
            doc, doc0, places, lo, lo0, part, begin, part0, begin0 = (value.as_py() for value in row)
            lo, lo0, rows = max(lo, 0), max(lo0, 0), set()
            (words, starts), (words0, starts0) = words_and_starts(part, begin), words_and_starts(part0, begin0)
            for place in places:
                at, at0, back, on = place["at"] - lo, place["at0"] - lo0, place["reach"], place["length"] + place["reach"]
                i, j = max(at - back, 0), max(at0 - back, 0)
                for s, e, s0, e0 in common_passages(words[i : at + on], words0[j : at0 + on], at - i, at0 - j):
                    s, e, s0, e0 = s + i, e + i, s0 + j, e0 + j
                    if doc != doc0 or lo0 + e0 <= lo + s:
                        rows.add((doc, lo + s, lo + e, starts[s], starts[e], doc0, lo0 + s0, lo0 + e0, starts0[s0], starts0[e0]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _joined(places: DataFrame) -> DataFrame:
    """Overlapping places of one document as one, under the name of the earliest copy."""
    in_order = Window.partitionBy("doc_id").orderBy("lo", "hi")
    before = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("lo") >= before).cast("int"), F.lit(1))
    runs = places.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    return runs.groupBy("doc_id", "_run").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.min("first").alias("first"),
    ).drop("_run")


def _seed_places(seeds: DataFrame) -> DataFrame:
    """(seed, doc_id, at, doc0, n): all places of the seeds that several documents have, the first document and the number of places."""
    owners = seeds.groupBy("seed").agg(F.min("doc_id").alias("doc0"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
    return stored(seeds.join(stored(owners.filter("doc0 < last").drop("last"), "shared-seeds"), "seed"), "seed-places")


def _with_first(places: DataFrame) -> DataFrame:
    """(doc_id, at, doc0, shift): every place with the first one of its seed, which lies `shift` words before it."""
    first = stored(places.filter("doc_id = doc0").groupBy("seed").agg(F.min("at").alias("at0")), "first-places")
    return places.join(first, "seed").filter("doc_id != doc0 OR at != at0").select(
        "doc_id", "at", "doc0", (F.col("at") - F.col("at0")).alias("shift")
    )


def _to_compare(pairs: DataFrame) -> DataFrame:
    """(doc_id, lo, hi, doc0, lo0, hi0, places): the parts of two texts to compare, and where in them seeds meet."""
    # Seeds in a row that a match is sure to pass are followed once.
    in_order = Window.partitionBy("doc_id", "doc0", "shift").orderBy("at")
    begins = F.coalesce((F.col("at") - F.lag("at").over(in_order) > SEED_WORDS + MOST_CHANGED).cast("int"), F.lit(1))
    runs = pairs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    runs = runs.groupBy("doc_id", "doc0", "shift", "_run").agg(F.min("at").alias("at"), (F.max("at") + SEED_WORDS).alias("to"))
    # Changes leave less than LEAST_RUN words without a seed between them, and similar passages have
    # one change in 45 words at most. So little more than the seeds' own stretch can lie beyond them.
    reach = (2 * LEAST_RUN + 0.8 * (F.col("to") - F.col("at"))).cast("int")
    lo, hi, at0 = F.col("at") - reach, F.col("to") + reach, F.col("at") - F.col("shift")
    # Two texts meet once, however many places they share; only places far apart in long texts meet on their own.
    near = [F.floor(F.col("at") / FAR_WORDS).alias("_near"), F.floor(at0 / FAR_WORDS).alias("_near0")]
    return stored(runs.groupBy("doc_id", "doc0", *near).agg(
        F.min(lo).alias("lo"), F.max(hi).alias("hi"), F.min(lo - F.col("shift")).alias("lo0"), F.max(hi - F.col("shift")).alias("hi0"),
        F.collect_list(F.struct("at", at0.alias("at0"), (F.col("to") - F.col("at")).alias("length"), reach.alias("reach"))).alias("places"),
    ).drop("_near", "_near0"), "candidates")


def _compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The similar passages around the places where seeds meet."""
    pairs = _to_compare(pairs)
    places = pairs.select("doc_id", "lo", "hi").unionByName(
        pairs.select(F.col("doc0").alias("doc_id"), F.col("lo0").alias("lo"), F.col("hi0").alias("hi"))
    ).distinct()
    wanted = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("wanted")), "wanted-parts")
    parts = stored(
        texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
            _part_rows, "doc_id long, lo int, hi int, begin int, part binary"
        ), "parts",
    )
    earlier = parts.select(*(F.col(name).alias(f"{name}0") for name in ("lo", "hi", "begin", "part")), F.col("doc_id").alias("doc0"))
    # Many texts may repeat one first text. The last join spreads them, so that they are compared in many tasks.
    both = pairs.join(earlier, ["doc0", "lo0", "hi0"]).join(parts, ["doc_id", "lo", "hi"])
    return stored(both.mapInArrow(_passage_rows, _FOUND), "passages")


def _outside(places: DataFrame, found: DataFrame, words: int) -> DataFrame:
    """The places (doc_id, at, ...) whose next `words` words are not all inside one copy found so far."""
    copies = found.select(F.col("doc_id").alias("_doc_id"), "lo", "hi").distinct()
    return places.join(copies, F.expr(f"doc_id = _doc_id AND at >= lo AND at + {words} <= hi"), "left_anti")


def _matches(docs: DataFrame) -> DataFrame:
    """All similar passages found, each with an earlier one.

    Every seed is compared with its first place. That place may share less than
    a passage, while later ones share more with each other. Where seeds are left
    outside all copies, the runs of LEAST_RUN words around them are therefore
    compared with their own first places. Similar passages always have such a run
    in common.
    """
    texts = docs.mapInArrow(_packed_texts, "doc_id long, packed binary")
    places = _seed_places(stored(docs.mapInArrow(_seed_rows, "doc_id long, at int, seed long"), "seeds"))
    found = _compared(texts, _with_first(places))
    # With two places only, nothing else is left to compare.
    left = _outside(places.filter("n > 2 AND doc_id != doc0").select("seed", "doc_id", "at"), found, SEED_WORDS)
    left = stored(left.select("seed").distinct(), "seeds-left")
    if left.isEmpty():
        return found
    around = places.join(left, "seed", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    windows = texts.join(stored(around, "places-left"), "doc_id").dropDuplicates(["doc_id"])
    windows = stored(windows.mapInArrow(_window_rows, "doc_id long, at int, seed long"), "windows")
    return found.unionByName(_compared(texts, _outside(_with_first(_seed_places(windows)), found, LEAST_RUN)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, n_words, passage, first_doc_id, removed) of passages that repeat across documents.

    Two passages are alike when they have at least 20 words and the five-word
    windows they share are at least 80 percent of all their windows. Of two
    alike passages the one that comes first, by doc_id and start, is kept;
    removed is true for the other. `passage` names the earliest copy found and
    first_doc_id is its document. An earlier copy that itself repeats a still
    earlier one is listed as removed only. start and end are UTF-8 byte offsets
    in the text, from the first word to the beginning of the word that follows.

    Texts that are null or have fewer than 20 words give no rows, nor do
    documents with a null doc_id. Repeated rows of a document count once.
    Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    found = _matches(docs)
    first = F.struct(F.col("doc0").alias("doc_id"), F.col("start0").alias("start"))
    copies = stored(_joined(found.select("doc_id", "lo", "hi", "start", "end", first.alias("first")).distinct()), "copies")
    kept = found.select(
        F.col("doc0").alias("doc_id"), *(F.col(f"{name}0").alias(name) for name in ("lo", "hi", "start", "end")), first.alias("first")
    ).distinct()
    inside = F.expr("k.doc_id = c.doc_id AND k.lo >= c.lo AND k.hi <= c.hi")
    kept = _joined(kept.alias("k").join(copies.alias("c"), inside, "left_anti"))
    return copies.withColumn("removed", F.lit(True)).unionByName(kept.withColumn("removed", F.lit(False))).select(
        "doc_id", "start", "end", (F.col("hi") - F.col("lo")).alias("n_words"), F.xxhash64("first.doc_id", "first.start").alias("passage"),
        F.col("first.doc_id").alias("first_doc_id"), "removed",
    )


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def one(text: str | None, cut: list | None) -> str | None:
        if text is None or cut is None:
            return text
        data, at, parts = text.encode("utf-8", "surrogatepass"), 0, []
        for span in sorted(cut, key=lambda s: s["start"]):
            parts.append(data[at : span["start"]])
            at = span["end"]
        return b"".join([*parts, data[at:]]).decode("utf-8", "surrogatepass")

    return pd.Series([one(*row) for row in zip(texts, spans)], dtype=object)


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The same rows and columns, with every removed passage cut out of `text`."""
    cut = passages.filter("removed").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_cut"))
    cut = stored(cut.withColumnRenamed("doc_id", "_doc_id"), "cuts")
    joined = docs.join(cut, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.withColumn("text", _without("text", "_cut")).select(*docs.columns)
