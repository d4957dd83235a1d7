"""Token counts of byte-level BPE tokenizers without making any ids.

The symbols of a piece form a linked list, and a heap holds its neighbouring
pairs by merge rank. The lowest pair is merged until no known pair is left, so a
piece has as many tokens as it had bytes, less the merges. A piece of n bytes
takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tokens import PIECE_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Most pieces whose counts a Python worker keeps; when they are full it starts anew.
KNOWN_PIECES = 1 << 20
#: Bits for a symbol's id in a pair, and for a position in the heap.
_ID_BITS, _AT_BITS = 24, 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files of this kind.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class MergeCounter:
    """Counts the tokens of texts as the tokenizer of a JSON file would make them.

    The strings of added tokens inside a text are one token each, as by default.
    """

    def __init__(self, content: bytes):
        file = json.loads(content)
        vocabulary, model = file["model"]["vocab"], file["model"]
        splitter = file.get("pre_tokenizer") or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        added = file.get("added_tokens") or []
        if model["type"] != "BPE" or not plain or file.get("normalizer") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer or a leading space is supported")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.symbols = [0] * 256
        for letter, byte in byte_letters().items():
            self.symbols[byte] = vocabulary[letter]
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            key = vocabulary[left] << _ID_BITS | vocabulary[right]
            self.merges.setdefault(key, rank << _ID_BITS | vocabulary[left + right])
        self.pieces = regex.compile(PIECE_PATTERN)
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.known: dict[str, int] = {}

    def piece(self, piece: bytes) -> int:
        """The tokens of one piece: its bytes less the merges."""
        merges, symbols = self.merges, [self.symbols[byte] for byte in piece]
        size = left = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [
            merge >> _ID_BITS << _AT_BITS | at
            for at, (one, other) in enumerate(pairwise(symbols))
            if (merge := merges.get(one << _ID_BITS | other)) is not None
        ]
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), 1 << _AT_BITS)
            right = after[at]
            if right >= size or symbols[at] < 0:
                continue
            merge = merges.get(symbols[at] << _ID_BITS | symbols[right])
            if merge is None or merge >> _ID_BITS != rank:
                continue  # one of the two has been merged since
            symbols[at], symbols[right] = merge & (1 << _ID_BITS) - 1, -1
            left -= 1
            after[at] = following = after[right]
            if following < size:
                before[following] = at
            for start in (before[at], at):
                if start >= 0 and after[start] < size:
                    merge = merges.get(symbols[start] << _ID_BITS | symbols[after[start]])
                    if merge is not None:
                        heappush(heap, merge >> _ID_BITS << _AT_BITS | start)
        return left

    def _plain(self, text: str) -> int:
        known, total = self.known, 0
        for piece in self.pieces.findall(text):
            count = known.get(piece)
            if count is None:
                if len(known) >= KNOWN_PIECES:
                    known.clear()
                count = self.piece(piece.encode())
                if len(piece) <= 64:
                    known[piece] = count
            total += count
        return total

    def text(self, text: str | None) -> int:
        """The tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        if self.added is None:
            return self._plain(text)
        parts = self.added.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))


@lru_cache(maxsize=2)
def merge_counter(content: bytes) -> MergeCounter:
    """The counter of a tokenizer file's contents, built once per Python process."""
    return MergeCounter(content)


def _counts(content: bytes) -> Callable[[pd.Series], pd.Series]:
    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(merge_counter(content).text).astype("int64")

    return count


def token_counts(docs: DataFrame, limit: int = 1024, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document.

    n_bytes is the length of the text in UTF-8, and over_limit tells whether it
    has more than `limit` tokens. The tokenizer file is by default the one in
    the folder that TOKENIZER_DIR names; the driver reads it and sends it along.

    A null text counts as empty: no bytes and no tokens. Repeated rows stay as
    they are, other columns are ignored, and an empty table gives no rows.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        content = file.read()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        _counts(content)(text).alias("n_tokens"),
    )
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
