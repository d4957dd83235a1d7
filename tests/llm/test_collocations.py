"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from llm_data import prose

from linkrank.llm import collocations as module
from linkrank.llm.collocations import collocations


def _plain(rows, least, top, share=50):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        longer, scored = Counter(), []
        for phrase, a in seen.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in seen.items():
            if len(phrase) == 1 or a < least or (longer[phrase] and 100 * longer[phrase] >= share * a):
                continue
            cuts = [(seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def _texts(seed, count):
    draw = random.Random(seed)
    parts = ["New York", "new york city", "of the", "a a a", "É é", "x y", "tea", "cup", ". ", "\n", "\r", "\t", ",", "of", "  "]
    return [" ".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(count)]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(module, "HELD_PHRASES", 50)
    rows = [(("en", "de", None, "")[i % 4], text) for i, text in enumerate(_texts(4, 300))] + [("en", None), ("fr", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least, top in ((10, 2000), (3, 7)):
        got = sorted(map(tuple, collocations(docs, least=least, top=top).collect()))
        assert got == _plain(rows, least, top) and len(got) > 20


def test_odd_and_missing_rows(odd_docs, no_docs):
    rows = [(row["lang"], row["text"]) for row in odd_docs.collect()]
    assert sorted(map(tuple, collocations(odd_docs).collect())) == _plain(rows, 10, 2000)
    assert collocations(no_docs).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(500):
        left, right = draw.randint(1, 10**13), draw.randint(1, 10**13)
        rows.append((draw.randint(1, min(left, right)), left, right))
    rows.append((10**14 - 1,) * 3)
    table = spark.createDataFrame(rows, "a long, l long, r long")
    got = table.select("a", "l", "r", module._score("a", "l", "r").alias("score")).collect()
    assert all(row["score"] == 10**6 * row["a"] ** 2 // (row["l"] * row["r"]) for row in got)


def test_rare_parts_are_left_out_only_when_certain(spark):
    words = prose(6, 500).split()
    table = module.BitTable(spark.createDataFrame([(w,) for w in words], "phrase string"))
    assert all(table.may_hold(w.encode()) for w in words)
    assert sum(table.may_hold(f"other{i}".encode()) for i in range(2000)) < 5
