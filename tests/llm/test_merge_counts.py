"""Token counts against the tokenizer library itself."""

import os
import random
import sys
import unicodedata

import pytest
from tokenizers import Tokenizer

from llm_data import prose

from linkrank.llm.merge_counts import TOKENIZER_FILE, merge_counter, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [len(found.ids) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def counter(path):
    with open(path, "rb") as file:
        return merge_counter(file.read())


def test_every_assigned_character_counts_as_in_the_library(library, counter):
    characters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn")]
    texts = [f"a{c}b {c}{c} 1{c}" for c in characters if ord(c) < 0x3400 or ord(c) % 17 == 0]
    wrong = [text for text, count in zip(texts, library(texts)) if counter.text(text) != count]
    assert wrong == []


def test_mixed_texts_count_as_in_the_library(library, counter):
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "'s", "'LL", "the", "The", "un", "believ", "able", "1234", "é", "日本", "🙂", "-", "...", "<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)]
    assert [counter.text(text) for text in texts] == library(texts)


def test_long_runs_need_no_square_time(library, counter):
    draw = random.Random(3)
    texts = ["a" * 300_000, "ab" * 100_001, " " * 50_000, "".join(draw.choices("abcdeing", k=200_000))]
    assert [counter.text(text) for text in texts] == library(texts)


def test_rows_and_the_limit(spark, odd_docs, no_docs, library):
    rows = [(row["doc_id"], row["text"] or "") for row in odd_docs.collect()]
    counts = library([text for _, text in rows])
    expected = [(doc_id, len(text.encode()), count, count > 1024) for (doc_id, text), count in zip(rows, counts)]
    got = list(map(tuple, token_counts(odd_docs).collect()))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert token_counts(no_docs).collect() == []
    docs = spark.createDataFrame([(1, prose(1, 40))], "doc_id long, text string")
    count = library([prose(1, 40)])[0]
    assert [token_counts(docs, limit=n).first()["over_limit"] for n in (count - 1, count)] == [True, False]
