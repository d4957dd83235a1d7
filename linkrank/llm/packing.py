"""Packing token sequences into training windows with bounded memory.

Each task keeps a fixed number of open windows. A document's full windows go
out at once; its remainder goes to the open window that it fills best. When
none has room, the fullest window is closed and a new one opened. Windows still
open at the end of a task are merged across tasks afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.llm.tokens import document_ids, encoding, rank_file, read_ranks

WINDOW = 2048
OPEN_WINDOWS = 64
END_ID = 1
#: Tasks whose leftover windows are merged together.
MERGED_TASKS = 64

PIECE_FIELDS = [
    ("doc_id", "long"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"),
    ("doc_tokens", "long"), ("sequence_id", "long"), ("offset", "long"),
]
COLUMNS = [name for name, _ in PIECE_FIELDS]
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in PIECE_FIELDS)


class Packer:
    """Places pieces best-fit into at most `limit` open windows of `capacity` tokens.

    A piece is a tuple whose third entry is its length. `put` returns the rows
    of the window that had to close, if any, each with sequence number and offset.
    """

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.windows: list[list] = []  # [free tokens, pieces]

    def close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for piece in pieces:
            rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1
        return rows

    def put(self, piece: tuple) -> list[tuple]:
        length, closed = piece[2], []
        if length == self.capacity:
            return self.close([piece])
        best = min((w for w in self.windows if w[0] >= length), key=lambda w: w[0], default=None)
        if best is None:
            if len(self.windows) >= self.limit:
                fullest = min(self.windows, key=lambda w: w[0])
                self.windows.remove(fullest)
                closed = self.close(fullest[1])
            best = [self.capacity, []]
            self.windows.append(best)
        best[0] -= length
        best[1].append(piece)
        if best[0] == 0:
            self.windows.remove(best)
            closed += self.close(best[1])
        return closed


def _pack_task(ranks: bytes, window: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        task = TaskContext.get().partitionId()
        packer = Packer(window, open_windows, task << 33)
        fields = [pa.field(name, pa.int64()) for name in COLUMNS]
        schema = pa.schema([*fields, pa.field("task", pa.int32()), pa.field("closed", pa.bool_())])

        def batch(rows: list[tuple], closed: bool) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(COLUMNS)
            flags = [pa.array([task] * len(rows), pa.int32()), pa.array([closed] * len(rows), pa.bool_())]
            return pa.RecordBatch.from_arrays([*columns, *flags], schema=schema)

        for part in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = document_ids(text.as_py(), encoder, END_ID)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows += packer.put((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            yield batch(rows, True)
        left = [row for w in packer.windows for row in packer.close(w[1])]
        yield batch(left, False)

    return run


def _merge_group(window: int):
    """Best-fit again, longest pieces first, over the leftovers of one group of tasks."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(window, len(rows) + 1, (1 << 62) + (int(key[0]) << 33))
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        pieces = rows[COLUMNS[:5]].astype(object).where(rows[COLUMNS[:5]].notna(), None)
        packed = [row for piece in pieces.itertuples(index=False, name=None) for row in packer.put(piece)]
        packed += [row for w in packer.windows for row in packer.close(w[1])]
        return pd.DataFrame(packed, columns=COLUMNS).astype("Int64")

    return run


def packed_sequences(
    docs: DataFrame,
    ranks_path: str | None = None,
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and a closing id. Every id lies in exactly one
    piece, a sequence's pieces lie end to end from offset 0, and no sequence
    holds more than `window` ids. Only documents longer than a window are cut.

    A null text counts as empty: its document is the closing id alone. Repeated
    rows are packed as documents of their own, a null doc_id is kept, other
    columns are ignored, and an empty table gives no rows.
    """
    ranks = read_ranks(ranks_path or rank_file())
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_pack_task(ranks, window, open_windows), f"{SCHEMA}, task int, closed boolean"),
        "packed",
    )
    left = pieces.filter(~F.col("closed")).withColumn("group", F.floor(F.col("task") / MERGED_TASKS))
    merged = left.groupBy("group").applyInPandas(_merge_group(window), SCHEMA)
    return pieces.filter("closed").select(COLUMNS).unionByName(merged)
