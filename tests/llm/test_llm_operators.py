"""The text operators against plain restatements of what they compute."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm_data import prose

from linkrank.llm import nearest, passages, similar_sets
from linkrank.llm.automaton import compile_patterns
from linkrank.llm.byte_pairs import byte_pair_round_trip, encode_texts, fold_piece
from linkrank.llm.components import components
from linkrank.llm.credentials import BASE_RULES, find_spans, mask_secrets, masked, secret_spans, span_digest
from linkrank.llm.licenses import license_notices
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.outliers import judged_documents, text_counts
from linkrank.llm.packing import packed_sequences
from linkrank.llm.sharding import balanced_shards
from linkrank.llm.tokens import parse_ranks, rank_file, read_ranks
from linkrank.llm.training_order import permuted, read_sequences, training_shards


def _tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def test_no_documents_give_no_rows(spark, no_docs):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for operator in (balanced_shards, packed_sequences, secret_spans, near_duplicates, judged_documents,
                     byte_pair_round_trip, license_notices, passages.repeated_passages, training_shards):
        assert operator(no_docs).collect() == [], operator.__name__
    assert nearest.nearest_vectors(vectors).collect() == []


def test_shards_are_even_gapless_and_keep_copies_together(spark, odd_docs):
    texts = [prose(i % 900, 60 + i % 50) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = balanced_shards(docs, shards=5).collect()
    sizes, slots, shards_of = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shards_of[data].add(row["shard"])
    assert len(rows) == len(texts) and sorted(sizes) == list(range(5))
    assert min(sizes.values()) > 0.97 * max(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in shards_of.values())
    assert {(r["doc_id"], r["size"]) for r in balanced_shards(odd_docs).collect()} >= {(1, 16), (2, 16), (8, 20_016)}


def test_one_huge_group_of_copies_leaves_no_shard_empty(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "CASE WHEN id < 300 THEN repeat('a', 50) ELSE repeat(cast(id AS string), 15) END AS text")
    sizes = {row["shard"]: row["count"] for row in balanced_shards(docs, shards=6).groupBy("shard").count().collect()}
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) < 330


def test_pieces_cover_every_id_once(odd_docs):
    texts = {row["doc_id"]: row["text"] for row in odd_docs.collect()}
    found, sequences = defaultdict(list), defaultdict(list)
    for row in packed_sequences(odd_docs, window=512).collect():
        found[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in texts.items():
        ids, copies = np.array([*_ids(text), 1], "<u4"), 2 if doc_id == 5 else 1
        pieces = sorted(found[doc_id], key=lambda p: p["start"])
        assert sum(p["length"] for p in pieces) == copies * len(ids)
        for p in pieces:
            part = ids[p["start"] : p["start"] + p["length"]]
            assert (p["ids_crc32"], p["doc_tokens"]) == (zlib.crc32(part.tobytes()), len(ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512


def test_training_order_is_a_permutation_and_reads_back(spark, odd_docs, scratch):
    for count in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(count), count, 5)) == list(range(count))
    rows = training_shards(odd_docs, f"{scratch}/shards", length=128, shard_sequences=50).orderBy("slot").collect()
    read = list(read_sequences(f"{scratch}/shards", length=128, shard_sequences=50))
    assert [row["ids_crc32"] for row in rows] == [zlib.crc32(ids.tobytes()) for ids in read]
    resumed = list(read_sequences(f"{scratch}/shards", slot=77, length=128, shard_sequences=50))
    assert [r.tolist() for r in resumed] == [r.tolist() for r in read[77:]]
    wanted = Counter(i for row in odd_docs.collect() for i in [*_ids(row["text"]), 50256])
    assert Counter(int(i) for ids, row in zip(read, rows) for i in ids[: row["n_tokens"]]) == wanted


def test_automaton_finds_every_start():
    patterns = [("ab+c?", False), ("(x|yz){2,3}", True), (r"[0-3\x41]{2}", False)]
    automaton, draw = compile_patterns(patterns), random.Random(4)
    for _ in range(2000):
        text = "".join(draw.choices("abcxyzXY01A4", k=draw.randint(0, 12)))
        wanted = {(i, k) for k, (p, any_case) in enumerate(patterns) for i in range(len(text))
                  if re.compile(p, re.I if any_case else 0).match(text, i)}
        assert {(i, k) for i, kinds in automaton.starts(text.encode()) for k in kinds} == wanted


def _plain_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_separate_scans(spark):
    # Made-up credentials, built from fragments for this test.
    parts = ["password", "PassWD", "secret", "token", "api_key", '"', "'", " ", ":", "=", "AKIA", "0123456789abcdef", "ABCDEFGHIJ", "é", "\n", "Ab1+/"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    assert all(find_spans(text, BASE_RULES) == _plain_spans(text) for text in texts)
    docs = spark.createDataFrame([(1, 'é token = "abcdefghijkl012" end'), (2, None)], "doc_id long, text string")
    first, second = span_digest(secret_spans(docs)).orderBy("doc_id").collect()
    assert (first["n_assign"], first["n_access"], first["n_hex"], first["spans"]) == (1, 0, 0, "assign:2:26")
    assert first["base_sha256"] == hashlib.sha256(b"assign:2:26").hexdigest()
    assert (second["spans"], second["base_sha256"]) == ("", hashlib.sha256(b"").hexdigest())
    assert [r["text"] for r in mask_secrets(docs).orderBy("doc_id").collect()] == ['é <assign>" end', None]


def test_whole_keys_and_known_tokens_are_masked():
    # Made-up keys and tokens, for this test only.
    lines = ["MIIEabc+/" * 7 + "A", "Zq09+/xy" * 8, "Ab12=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    for key in ("\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), f"{begin}\n{header}" + "\n".join([*lines, end]),
                "\n".join([begin, *lines]), "\r\n".join([begin, *lines[:2]]), begin):
        assert masked(f"é before {key}\nand after it - more") == "é before <private_key>\nand after it - more"
    tokens = {
        "github": "ghp_" + "aZ3k" * 9, "gitlab": "glpat-" + "x-Y_9" * 4, "slack": "xoxb-" + "1234-abCD" * 3, "google": "AIza" + "Sy_-9" * 7,
        "stripe": "sk_live_" + "Qw7e" * 6, "jwt": "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln-_x",
    }
    for kind, token in tokens.items():
        assert masked(f"use {token} here") == f"use <{kind}> here"
    assert masked("ghp_short AIza eyJ.eyJ. xoxb- words") == "ghp_short AIza eyJ.eyJ. xoxb- words"


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words)} if 0 < len(words) < 5 else set(zip(*(words[i:] for i in range(5))))


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    draw, rows = random.Random(6), []
    for base in range(12):
        words = prose(base, 150).split()
        for _ in range(10):
            copy = list(words)
            for at in draw.sample(range(150), draw.choice([0, 1, 2, 3, 4, 9])):
                copy[at] = "changed"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets, group = [_shingles(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(rows))}
    odd = near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert {(r["doc_id"], r["component_id"]) for r in odd} >= {(1, 1), (2, 2), (3, 3), (5, 5), (6, 5), (None, None)}


def test_rarest_shingles_lose_no_similar_pair(spark):
    draw, rows = random.Random(8), []
    for i in range(160):
        base = [(i % 3) * 1000 + j for j in range(draw.choice([5, 40, 60, 66]))]
        rows.append(sorted({draw.randrange(10**6) if draw.random() < draw.choice([0, 0.05, 0.1, 0.2]) else x for x in base}))
    sets = spark.createDataFrame([(i, bytearray(np.array(x, np.uint64).tobytes())) for i, x in enumerate(rows)], "id long, shingles binary")
    members = spark.createDataFrame([(i, len(x), i) for i, x in enumerate(rows)], "id long, n long, component long")
    for percent in (80, 85):
        got = {frozenset(row) for row in similar_sets._pairs_by_rarest(members, sets, percent).collect()}
        similar = {frozenset((a, b)) for a in range(160) for b in range(a)
                   if 100 * len({*rows[a]} & {*rows[b]}) >= percent * len({*rows[a]} | {*rows[b]})}
        assert len(similar) > 100 and similar <= got and len(got) < 160 * 159 / 2 / 2


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages_are_found_inside_lines_and_cut_once(spark):
    shared = prose(50, 90).replace("\n", " ")
    texts = {i: prose(i, 100).replace("\n", " ") for i in range(1, 7)}
    for i in (2, 4, 6):
        texts[i] = f"{texts[i]} {shared} {prose(60 + i, 70)}"
    texts |= {7: None, 8: "", 9: "All rights reserved."}
    docs = spark.createDataFrame([(*item, "en") for item in texts.items()], "doc_id long, text string, start string")
    found = passages.repeated_passages(docs)
    rows = found.collect()
    assert {row["doc_id"] for row in rows} == {2, 4, 6} and {row["first_doc_id"] for row in rows} == {2}
    assert {row["doc_id"] for row in rows if row["removed"]} == {4, 6}
    cleaned = {row["doc_id"]: row["text"] for row in passages.remove_repeats(docs, found).collect()}
    assert all(cleaned[i] == texts[i] for i in texts if i not in (4, 6))
    assert all(len(cleaned[i].split()) < len(texts[i].split()) - 45 for i in (4, 6))


def test_repeated_passages_reach_their_true_ends(spark):
    texts, want = {}, {}
    for n in range(60):
        words = prose(5000 + n, 60 if n % 2 else 51).split()
        copy = list(words)
        if n % 2:
            copy[8 + n % 44] = "changed"
        for doc_id, part in ((2 * n, words), (2 * n + 1, copy)):
            before, after = (prose(seed + doc_id, 70).split() for seed in (6000, 7000))
            texts[doc_id] = " ".join([*before, f"b{doc_id}", *part, f"a{doc_id}", *after])
            want[doc_id] = (" ".join([*before, f"b{doc_id}", ""]), " ".join([f"a{doc_id}", *after]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cleaned = {row["doc_id"]: row["text"] for row in passages.remove_repeats(docs, passages.repeated_passages(docs)).collect()}
    assert cleaned == {i: "".join(want[i]) if i % 2 else text for i, text in texts.items()}


def test_passages_are_found_though_an_earlier_text_holds_a_shorter_piece(spark):
    shared = prose(8000, 60).split()[:20]
    texts = {
        doc_id: " ".join([*prose(8100 + doc_id, 40).split(), f"b{doc_id}", *part, f"a{doc_id}", *prose(8200 + doc_id, 40).split()])
        for doc_id, part in enumerate([shared[:19], shared, shared])
    }
    seeds = [set(passages.seeds(text)[1].tolist()) for text in texts.values()]
    assert seeds[1] & seeds[2] and seeds[1] & seeds[2] <= seeds[0]  # the first text has all that the others share
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    got = {(row["doc_id"], texts[row["doc_id"]].encode()[row["start"] : row["end"]].decode().strip(), row["removed"]) for row in found}
    assert got == {(1, " ".join(shared), False), (2, " ".join(shared), True)}


def test_neighbours_reach_the_recall_and_ignore_unusable_vectors(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(30, 32))
    vectors = centres[draw.integers(0, 30, 3000)] + 0.5 * draw.normal(size=(3000, 32))
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    vectors = vectors.astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [0.0] * 32), (3040, [float("nan")] * 32), (3060, [None] * 32)]
    got = defaultdict(list)
    for row in nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append(row["vec_id"])
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]) & set(got[query]))
    assert sorted(got) == list(range(0, 3000, 20)) and hits / (20 * len(got)) >= 0.9
    copies = [i for i in got[120] if 100 <= i < 400]
    assert len(copies) > 10 and copies == [i for i in range(100, 121) if i != 120][: len(copies)]


def test_stray_vector_lengths_do_not_displace_the_usual_one(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(40)] + [(100 + i, [1.0] * (4 + i)) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = Counter(row["query_id"] for row in nearest.nearest_vectors(vectors, nearest=5).collect())
    assert got == {0: 5, 20: 5}


def test_text_counts():
    repeated = "a b c d e f\na b c d e f\n \n#x|"
    assert text_counts(repeated) == (13, 15, 2, 1, 12)
    assert text_counts(None) == text_counts("") == (0, 0, 0, 0, 0)
    assert text_counts("a\u00a0b") == (1, 3, 0, 0, 0)


def test_outliers_go_and_ordinary_documents_stay(spark, odd_docs):
    rows = [(i, prose(i, 100 + i % 80), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "***" for w in prose(i, 120).split()), "en", "a") for i in range(20)]
    docs = spark.createDataFrame([*rows, (2000, "too short", "en", "a")], "doc_id long, text string, lang string, source string")
    kept = {row["doc_id"] for row in judged_documents(docs).filter("kept").collect()}
    assert kept == set(range(300))
    assert judged_documents(odd_docs).count() == odd_docs.count()


def test_small_sources_are_judged_by_their_language_or_all(spark):
    rows = [(i, prose(i, 100 + i % 80), "en", f"s{i % 30}") for i in range(300)]
    noisy = " ".join(w + "***" for w in prose(1, 120).split())
    rows += [(1000, noisy, "en", "s1"), (1001, noisy, "fr", "new"), (1002, prose(2, 120), "fr", "new"), (1003, noisy, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {row["doc_id"] for row in judged_documents(docs).filter("kept").collect()} == {*range(300), 1002}


def test_an_outlier_in_any_one_statistic_goes(spark):
    rows = [(i, prose(i, 100 + i % 80)) for i in range(300)]
    words = prose(400, 130).split()
    short = [" ".join(words[3 * i : 3 * i + 3]) for i in range(12)]
    draw = random.Random(9)
    rows += [
        (1000, prose(401, 12_000)), (1001, " ".join(w * 4 for w in words)), (1002, prose(402, 130).replace("a", "#")),
        (1003, "\n".join(x for _ in range(4) for x in [*draw.sample(short, 12), prose(draw.randint(500, 10**6), 11)])),
        (1004, " ".join([*words[:110], *words[:12]])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'a' AS source")
    judged = {row["doc_id"]: row for row in judged_documents(docs).collect()}
    assert {i for i, row in judged.items() if row["kept"]} == set(range(300))
    assert not any(judged[i]["base_failed"] for i in (1000, 1001, 1002, 1004))


def test_byte_pairs_equal_the_tokenizer(odd_docs):
    got = {row["doc_id"]: row for row in byte_pair_round_trip(odd_docs).collect()}
    for doc in odd_docs.collect():
        row, ids = got[doc["doc_id"]], np.array(_ids(doc["text"]), "<u4")
        assert row["n_tokens"] == len(ids) and row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((doc["text"] or "").encode()).hexdigest()


def test_a_round_trip_takes_one_python_worker_a_task(odd_docs):
    plan = byte_pair_round_trip(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_rare_pieces_fold_where_they_stand(spark):
    texts = [prose(20, 150), "don't  stop\n\n", "", None, "naïve 🙂🙂 12345 ..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = {token.hex().upper(): rank for token, rank in parse_ranks(read_ranks(rank_file())).items()}
    got = {row["doc_id"]: row["ids"] for row in encode_texts(docs, ranks, common=1).collect()}
    assert got == {i: _ids(text) for i, text in enumerate(texts)}


def test_a_very_long_piece_folds_in_few_steps():
    ranks = parse_ranks(read_ranks(rank_file()))
    letters = "".join(random.Random(4).choices("aeinorst", k=300_000))
    for piece in (letters, "x" * 300_000, "é" * 999):
        assert fold_piece(piece.encode(), ranks) == _ids(piece)


def test_license_notices_follow_ordered_rules(spark):
    texts = [
        "Words.\nLicensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.\nMore",
        "MIT License\nAll rights reserved. ALL RIGHTS RESERVED!", "This MIT licensed thing has no notice.", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, license_notices(docs).collect())) == [(0, "Apache-2.0", 1), (1, "MIT", 1), (1, "all rights reserved", 2)]
