"""Byte-level BPE token ids inside Spark tasks.

A rank file lists one token a line: its bytes in base64, then its rank, which
is also its id. The driver reads the file once and ships its contents with the
task function, so executors need no local copy.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

#: A text is cut into these pieces, and merges never cross a piece's edges.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in a tokenizer folder, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in content.splitlines() if line)
    }


@lru_cache(maxsize=2)
def encoding(content: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's contents, built once per Python process."""
    return tiktoken.Encoding(
        "ranks", pat_str=PIECE_PATTERN, mergeable_ranks=parse_ranks(content), special_tokens={}
    )


def document_ids(text: str | None, encoder: tiktoken.Encoding, end_id: int) -> np.ndarray:
    """Ids of a whole text and the closing id; a null text counts as empty.

    The strings of special tokens have no special meaning inside a text.
    """
    ids = encoder.encode_ordinary(text or "")
    ids.append(end_id)
    return np.array(ids, dtype="<u4")
