"""Byte-level BPE: encoding texts to ids and back.

A text is cut into pieces, and a piece is folded from single bytes: each step
merges the neighbouring parts whose union has the lowest rank. A heap holds the
pairs that can be merged, so a piece of n bytes takes n log n steps, however
long it is.

Most pieces of a corpus are repeats of common ones. Each Python worker therefore
keeps the ids of the pieces it met. The result does not depend on which pieces
it knows, and no text leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tokens import PIECE_PATTERN, parse_ranks, rank_file, read_ranks

#: Most pieces whose ids a Python worker keeps; when they are full it starts anew.
COMMON_PIECES = 1 << 19
#: Longer pieces hardly ever repeat and are not kept.
LONGEST_KNOWN = 64
#: Texts whose ids are held at once.
_TEXTS = 500


def fold_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids that ranked merges leave of a piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # A part is named by its first byte; `after` and `before` name its neighbours.
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at : at + 2])) is not None]
    heapify(heap)
    while heap:
        _, at, end = heappop(heap)
        middle = after[at]
        if middle >= size or after[middle] != end:
            continue  # one of the two has been merged since
        after[at], after[middle] = end, size
        if end < size:
            before[end] = at
        for start in (before[at], at):
            if start >= 0 and after[start] < size:
                stop = after[after[start]]
                rank = ranks.get(piece[start:stop])
                if rank is not None:
                    heappush(heap, (rank, start, stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class _KnownPieces(dict):
    """The ids of pieces, as 32-bit integers one after the other; unknown pieces are folded."""

    def __init__(self, ranks: dict[bytes, int], most: int):
        super().__init__()
        self.ranks, self.most = ranks, most

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(fold_piece(piece.encode(), self.ranks), "<i4").tobytes()
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


def _lines(ranks: dict[str, int]) -> bytes:
    """Ranks as one value that is quick to send with every task."""
    return "\n".join(f"{token} {rank}" for token, rank in ranks.items()).encode()


def _tokens(lines: bytes) -> dict[bytes, int]:
    return {bytes.fromhex(token): int(rank) for token, rank in (line.split() for line in lines.decode().splitlines())}


@lru_cache(maxsize=2)
def _known_pieces(lines: bytes, most: int) -> _KnownPieces:
    return _KnownPieces(_tokens(lines), most)


@lru_cache(maxsize=2)
def _bytes_of_ids(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _tokens(lines).items()}


def _encoded(lines: bytes, common: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of (doc_id, text) into batches of (doc_id, ids)."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pieces = _known_pieces(lines, common), regex.compile(PIECE_PATTERN)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(first, _TEXTS)
                ids = [b"".join(map(known.__getitem__, pieces.findall(text.as_py()))) for text in part["text"]]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], names=["doc_id", "ids"])

    return encoded


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, ranks: dict[str, int], common: int = COMMON_PIECES) -> DataFrame:
    """(doc_id, ids) of every document; `ranks` maps tokens, as hex strings, to their ids.

    `common` is the number of pieces that a Python worker may keep.
    """
    rows = _texts(docs)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_encoded(_lines(ranks), common), schema)


def _decoded(ids: np.ndarray, lines: bytes) -> bytes:
    return b"".join(map(_bytes_of_ids(lines).__getitem__, ids.tolist()))


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _bytes_from_ids(one: Callable[[np.ndarray], bytes]) -> Callable[[Column], Column]:
    @F.pandas_udf(T.BinaryType())
    def every(ids: pd.Series) -> pd.Series:
        return pd.Series([one(row) for row in ids], dtype=object)

    return every


def decode_ids(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes of a text from its ids: the tokens' bytes, one after the other."""
    lines = _lines(ranks)
    return _bytes_from_ids(lambda row: _decoded(row, lines))(ids)


def packed_ids(ids: Column) -> Column:
    """Ids as unsigned 32-bit integers, little end first."""
    return _bytes_from_ids(_packed)(ids)


def byte_pair_round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document.

    ids_sha256 is taken over the ids as unsigned 32-bit integers, little end
    first, and decoded_sha256 over the bytes that decoding the ids gives back.

    A null or empty text has no ids. Repeated rows stay as they are, other
    columns are ignored, and an empty table gives no rows.
    """
    ranks = {token.hex().upper(): rank for token, rank in parse_ranks(read_ranks(ranks_path or rank_file())).items()}
    lines = _lines(ranks)
    encoded = _encoded(lines, COMMON_PIECES)

    # Both ways in one Python worker a task: ids never leave it, and there is no second one to hold the ranks.
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches):
            rows = [row.values.to_numpy() for row in batch["ids"]]
            columns = [
                pa.array([len(ids) for ids in rows], pa.int64()),
                pa.array([sha256(_packed(ids)).hexdigest() for ids in rows], pa.string()),
                pa.array([sha256(_decoded(ids, lines)).hexdigest() for ids in rows], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = _texts(docs)
    digest_fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return rows.mapInArrow(digests, T.StructType([rows.schema["doc_id"], *digest_fields]))
