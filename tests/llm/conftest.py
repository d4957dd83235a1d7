import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from llm_data import prose

@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeated rows, null columns, a long text and columns with clashing names."""
    same = prose(1, 80)
    rows = [
        (1, None, "en", "a"), (2, "", None, None), (3, " \n\t", "en", "a"), (4, "one two", "en", None),
        (5, same, "en", "a"), (5, same, "en", "a"), (6, same, "de", "b"), (7, prose(2, 30_000), "en", "a"),
        (8, "x" * 20_000, "en", "a"), (9, "naïve café 日本語 🙂  two  spaces\r\n", "fr", "c"), (None, prose(3, 40), "en", "a"),
    ]
    rows = [(*row, 7, "clash", 1.5, 0) for row in rows]
    schema = "doc_id long, text string, lang string, source string, size int, shard string, kept double, id int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
