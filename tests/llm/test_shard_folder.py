import base64

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.training_order import compressed, training_shards


def test_used_folders_and_wide_ids_are_refused(odd_docs, scratch):
    with open(f"{scratch}/shard-00000000.bin", "wb") as file:
        file.write(b"earlier")
    with pytest.raises(FileExistsError):
        training_shards(odd_docs, scratch)
    ranks = f"{scratch}/wide"
    with open(ranks, "wb") as file:
        file.write(base64.b64encode(b"a") + b" 65536\n")
    with pytest.raises(ValueError):
        training_shards(odd_docs, f"{scratch}/new", ranks)


def test_records_travel_compressed():
    record = (np.arange(2048, dtype="<u2") % 300).tobytes()
    packed = compressed(record)
    assert len(packed) < 2048 and pa.decompress(packed, decompressed_size=4096, codec="zstd", asbytes=True) == record
