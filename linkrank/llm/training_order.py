"""Writing token sequences to disk in a shuffled training order.

Texts are turned into token ids, laid end to end and cut into sequences of
equal length. A keyed Feistel network permutes the sequence numbers; numbers
that it maps outside the range are mapped again until they fall inside. Each
sequence so gets its slot in the training order without a table of the order.
Sequences are then sorted by slot into shard files of fixed-size records, which
a trainer reads front to back and can enter at any slot.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tables import stored
from linkrank.llm.tokens import document_ids, encoding, parse_ranks, rank_file, read_ranks
from linkrank.llm.words import mixed
from linkrank.sources.storage import scratch_path

LENGTH = 2048
SHARD_SEQUENCES = 4096
#: Closes each document and fills up the last sequence of a task.
END_ID = 50256
ROUNDS = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence numbers under the permutation of 0 to `count` - 1 that `key` picks."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * _STEP + np.uint64(key))
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right * _STEP + round_key) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= count
    return slots.astype(np.int64)


def _sequence_task(ranks: bytes, length: int):
    schema = pa.schema([
        ("task", pa.int32()), ("number", pa.int64()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = encoding(ranks), TaskContext.get().partitionId(), 0
        held, owners = np.empty(0, "<u2"), []

        def rows(ids: np.ndarray, count: int) -> pa.RecordBatch:
            """The first `count` sequences of `ids`; `owners` has (end, doc_id) of the texts in it."""
            nonlocal number
            lists, at = [], 0
            for i in range(count):
                while at < len(owners) and owners[at][0] <= i * length:
                    at += 1
                last = at
                while last < len(owners) and (last == at or owners[last - 1][0] < (i + 1) * length):
                    last += 1
                lists.append([doc_id for _, doc_id in owners[at:last]])
            columns = [
                pa.array([task] * count, pa.int32()), pa.array(range(number, number + count), pa.int64()),
                pa.array([min(length, len(ids) - i * length) for i in range(count)], pa.int32()), pa.array(lists, pa.list_(pa.int64())),
                pa.array([np.pad(c := ids[i * length : (i + 1) * length], (0, length - len(c)), constant_values=END_ID).tobytes() for i in range(count)], pa.binary()),
            ]
            number += count
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                parts, end = [held], len(held)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    parts.append(document_ids(text.as_py(), encoder, END_ID).astype("<u2"))
                    end += len(parts[-1])
                    owners.append((end, doc_id))
                ids = np.concatenate(parts)
                full = len(ids) // length
                yield rows(ids, full)
                held = ids[full * length :]
                owners[:] = [(end - full * length, doc_id) for end, doc_id in owners if end > full * length]
        if len(held):
            yield rows(held, 1)

    return run, "task int, number long, n_tokens int, doc_ids array<long>, ids binary"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as Spark writes it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path)))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def compressed(record: bytes) -> bytes:
    """A record for its way to the shard's file; ids as such hardly shrink when they are shuffled."""
    return pa.compress(record, codec="zstd", asbytes=True)


@F.pandas_udf(T.BinaryType())
def _all_compressed(records: pd.Series) -> pd.Series:
    return records.map(compressed)


def _write_task(folder: str, shard_sequences: int, length: int):
    """Write each shard under a name of its own attempt, then give it its final name at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        attempt = TaskContext.get().taskAttemptId()
        shard, out = None, None

        def finish() -> None:
            if out is not None:
                out.close()
                final = f"{root}/{_shard_name(shard)}"
                if files.get_file_info(final).type == fs.FileType.NotFound:
                    files.move(f"{final}.{attempt}", final)
                else:
                    files.delete_file(f"{final}.{attempt}")

        for batch in batches:
            sums = []
            for slot, packed in zip(batch["slot"].to_pylist(), batch["ids"]):
                ids = pa.decompress(packed.as_buffer(), decompressed_size=2 * length, codec="zstd")
                if slot // shard_sequences != shard:
                    finish()
                    shard = slot // shard_sequences
                    out = files.open_output_stream(f"{root}/{_shard_name(shard)}.{attempt}")
                out.write(ids)
                sums.append(zlib.crc32(ids))
            slots = batch["slot"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["slot"], pa.array(slots // shard_sequences, pa.int64()), pa.array(slots % shard_sequences, pa.int64()),
                    batch["n_tokens"], pa.array(sums, pa.int64()), batch["doc_ids"],
                ],
                names=["slot", "shard", "record", "n_tokens", "ids_crc32", "doc_ids"],
            )
        finish()

    return run, "slot long, shard long, record long, n_tokens int, ids_crc32 long, doc_ids array<long>"


def training_shards(
    docs: DataFrame, folder: str | None = None, ranks_path: str | None = None,
    key: int = 1, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write shard files into `folder` and return one row per sequence.

    (slot, shard, record, n_tokens, ids_crc32, doc_ids): slots run from 0
    without gaps, and record is the sequence's place in its shard's file. A
    record is `length` unsigned 16-bit ids, little end first. n_tokens counts
    the ids before padding, and doc_ids lists the documents with ids in the
    sequence. Without a folder, a new one under the checkpoint folder is used; a
    folder that holds anything, and ids over 16 bits, are refused before any work.

    A document is its ids and a closing id, so a null or empty text is the
    closing id alone. Repeated rows are written as often as they occur, other
    columns are ignored, and an empty table gives no files and no rows.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "training-shards")
    files, root = _open_folder(folder)
    if files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"shard folder is not empty: {folder}")
    ranks = read_ranks(ranks_path or rank_file())
    if max(parse_ranks(ranks).values()) >= 1 << 16:
        raise ValueError("records hold 16-bit ids, and the rank file has larger ones")
    run, schema = _sequence_task(ranks, length)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sequences = stored(texts.mapInArrow(run, schema), "sequences")
    per_task = stored(sequences.groupBy("task").agg(F.count(F.lit(1)).alias("n")), "sequence-counts")
    count = per_task.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf(T.LongType())
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    placed = sequences.join(starts, "task").withColumn("slot", slot_of(F.col("first") + F.col("number")))
    files.create_dir(root, recursive=True)
    write, schema = _write_task(folder, shard_sequences, length)
    ordered = (
        placed.select("slot", "n_tokens", "doc_ids", _all_compressed("ids").alias("ids"), F.floor(F.col("slot") / shard_sequences).alias("shard"))
        .repartitionByRange(max(1, -(-count // shard_sequences)), "shard").sortWithinPartitions("slot")
    )
    return stored(ordered.mapInArrow(write, schema), "training-order")


def read_sequences(folder: str, slot: int = 0, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Sequences in training order from any slot on, one array of ids at a time."""
    files, root = _open_folder(folder)
    shard, record = divmod(slot, shard_sequences)
    while files.get_file_info(path := f"{root}/{_shard_name(shard)}").type == fs.FileType.File:
        with files.open_input_file(path) as file:
            file.seek(record * length * 2)
            while data := file.read(length * 2):
                yield np.frombuffer(data, "<u2")
        shard, record = shard + 1, 0
