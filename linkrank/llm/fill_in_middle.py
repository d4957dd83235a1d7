"""Fill-in-the-middle texts: the blocks of a text exchanged in place, and put back exactly.

A text is cut at two line starts into prefix, middle and suffix. Each block gets
a sentinel before it, and neighbouring blocks then change places inside one
buffer by three reversals. A model trained on the result learns to write the
middle when it knows what stands before and after it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Let the neighbouring blocks start..cut and cut..end change places, by three reversals."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        data[low:high] = data[low:high][::-1]


def arranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its blocks, cut at two byte positions, in the order of `form`."""
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    suffix = second + len(PREFIX) + len(MIDDLE)
    exchange(data, first + len(PREFIX) if form == PREFIX_FIRST else 0, suffix, len(data))
    return bytes(data)


def restored(data: bytes, form: str) -> bytes:
    """The text that `arranged` started from. Each sentinel occurs once, so it marks its block."""
    if form == PLAIN:
        return data
    data = bytearray(data)
    if form == PREFIX_FIRST:
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    else:
        exchange(data, 0, data.index(PREFIX), len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return bytes(data)


def _characters(text: bytes) -> int:
    """Code points of a UTF-8 text: its bytes but those that continue a character."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _line_starts(text: bytes) -> np.ndarray:
    """The byte positions before, between and after the lines of a text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def rearranged(doc_id: int | None, text: bytes, seed: int, percent: int, suffix_first_percent: int) -> tuple:
    """(text, form, lines, prefix_chars, middle_chars) of one document."""
    starts = _line_starts(text)
    lines = len(starts) - 1
    if doc_id is None or not text or any(sentinel in text for sentinel in (PREFIX, SUFFIX, MIDDLE)):
        return text, PLAIN, lines, None, None
    one, other, chance, order = struct.unpack(">4I", sha256(f"{seed}:{doc_id}".encode()).digest()[:16])
    if chance % 100 >= percent:
        return text, PLAIN, lines, None, None
    first, second = (int(starts[i]) for i in sorted((one % (lines + 1), other % (lines + 1))))
    form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
    return arranged(text, first, second, form), form, lines, _characters(text[:first]), _characters(text[first:second])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """(doc_id, text, form, n_lines, prefix_chars, middle_chars) of every document.

    The two cuts, whether a text is changed at all (`percent` of 100) and which
    form it takes are drawn from a hash of the seed and the doc_id, so a rerun
    gives the same texts. form is psm (prefix, suffix, middle), spm (suffix,
    prefix, middle) or plain for an unchanged text. Lengths are in code points
    and null for plain texts.

    A null text counts as empty. Empty texts, texts that contain a sentinel and
    rows without a doc_id stay plain. Repeated rows stay as they are, other
    columns are ignored, and an empty table gives no rows.
    """

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                rearranged(doc_id.as_py(), text.as_py(), seed, percent, suffix_first_percent)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
            ]
            kinds = (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "text", "form", "n_lines", "prefix_chars", "middle_chars"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        changed, "doc_id long, text binary, form string, n_lines long, prefix_chars long, middle_chars long"
    )
    return rows.withColumn("text", F.col("text").cast("string"))


@F.pandas_udf(T.BinaryType())
def _restored(texts: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series(list(map(restored, texts, forms)), dtype=object)


def restore_texts(changed: DataFrame) -> DataFrame:
    """(doc_id, text): the original texts, from the columns text and form alone."""
    text = _restored(F.col("text").cast("binary"), "form")
    return changed.select("doc_id", text.cast("string").alias("text"))


def fill_in_middle_digest(docs: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of every document."""
    text = F.col("text").cast("binary")
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(text, 256).alias("output_sha256"), F.sha2(_restored(text, "form"), 256).alias("restored_sha256"),
    )
