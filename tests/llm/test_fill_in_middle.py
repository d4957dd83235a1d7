"""Rearranged texts against a restatement on strings, and their exact way back."""

import hashlib
import random
import re

from llm_data import prose

from linkrank.llm.fill_in_middle import PLAIN, exchange, fill_in_middle, fill_in_middle_digest, restore_texts


def _plain_row(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), computed on strings."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if doc_id is None or not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    found = []
    for doc_id, text in rows:
        *counts, output = _plain_row(doc_id, text)
        found.append((doc_id, *counts, _sha(output), _sha(text or "")))
    return sorted(found, key=repr)


def test_three_reversals_exchange_neighbours():
    for start, cut, end in ((0, 3, 7), (2, 2, 5), (1, 6, 6), (0, 0, 0)):
        data = bytearray(b"abcdefgh")
        exchange(data, start, cut, end)
        assert data == b"abcdefgh"[:start] + b"abcdefgh"[cut:end] + b"abcdefgh"[start:cut] + b"abcdefgh"[end:]


def test_rearranged_texts_equal_the_plain_statement(spark):
    draw = random.Random(1)
    parts = ["\n", "\n\n", "é", "🙂 b", "a\r", " ", "<", "<S", ">", "P>", "M>", "word ", "<S>"]
    texts = ["".join(draw.choices(parts, [5] * 12 + [1], k=draw.randint(0, 25))) for _ in range(800)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, fill_in_middle_digest(docs).collect()), key=repr)
    assert got == _expected(rows)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_odd_rows_stay_whole(odd_docs, no_docs):
    rows = [(row["doc_id"], row["text"]) for row in odd_docs.collect()]
    assert sorted(map(tuple, fill_in_middle_digest(odd_docs).collect()), key=repr) == _expected(rows)
    assert fill_in_middle_digest(no_docs).collect() == []


def test_texts_come_back_from_text_and_form(spark):
    rows = [(i, prose(i, 80)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    changed = fill_in_middle(docs, seed=3, percent=60, suffix_first_percent=0)
    forms = [row["form"] for row in changed.collect()]
    assert set(forms) == {PLAIN, "psm"} and 90 < forms.count("psm") < 150
    assert sorted(map(tuple, restore_texts(changed).collect())) == rows
