"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Documents with equal shingle sets form one class, and only its smallest id goes
on. Classes that agree in a band of their signatures are compared on their full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.minhash import band_keys, signature
from linkrank.llm.similar_sets import linked_groups
from linkrank.llm.tables import stored
from linkrank.llm.words import window_hashes, word_hashes, word_list

SHINGLE_WORDS = 5
#: Two sets at the threshold of 85 percent share no band with a chance of about 3 in 10 million.
BANDS = 32
BAND_ROWS = 6


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles, letters A-Z in lower case."""
    return np.unique(window_hashes(word_hashes(word_list(text, lower=True)), size))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
            bands.append(band_keys(signature(shingles, BANDS * BAND_ROWS), BANDS) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "key", "bands"],
        )


@F.pandas_udf(T.BinaryType())
def _set_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text).tobytes() for text in texts], dtype=object)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Two documents are linked when their sets of distinct five-word shingles
    have an intersection of at least `percent` percent of their union. A text
    of fewer words is one shingle. component_id is the smallest doc_id that
    links lead to, and the document with that id is the one to keep.

    A text that is null or has no words has no shingles and is linked with
    nothing. Rows that repeat a doc_id are returned as often as they occur. A
    row with a null doc_id takes no part: its component is null and it is kept.
    Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, key binary, bands array<long>"), "signatures")
    named = rows.filter("doc_id IS NOT NULL AND key IS NOT NULL")
    classes = stored(
        named.groupBy("key").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.min("bands").alias("bands")),
        "classes",
    )

    def sets_of(wanted: DataFrame) -> DataFrame:
        texts = docs.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").dropDuplicates(["id"])
        return texts.select("id", _set_bytes("text").alias("shingles"))

    groups = linked_groups(classes.select("id", "n", F.explode("bands").alias("bucket")), sets_of, percent)
    labels = stored(
        classes.select("key", "id").join(groups, F.col("id") == F.col("node"), "left")
        .select("key", F.coalesce("component", "id").alias("component")),
        "labels",
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "key").join(labels, "key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
