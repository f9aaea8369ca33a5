"""Document operators against brute force, round trips and planted cases.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnscope.llm import bpe, exact_dedup, language, license_scan, near_dups, packing, queries, toxicity
from txnscope.llm.common import read_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, key string, words string, root long"


def table(spark, texts, parts=3):
    """Documents with extra columns whose names clash with those inside the operators."""
    return spark.createDataFrame([(i, t, "k", None, 7) for i, t in enumerate(texts)], DOCS).repartition(parts)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    long = sentence(rng, 30_000)
    return ["", None, "Same Text", "same text", "SAME TEXT", "É", "é", " ", "!!!", long, long, "x" * 70_000, "the <|endoftext|> end", *["hot"] * 40]


def test_copies_match_a_plain_grouping(spark, odd_texts):
    got = {r["doc_id"]: r for r in exact_dedup.copies(table(spark, odd_texts, 40), keep="largest").collect()}
    keys = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in odd_texts]
    assert len(got) == len(odd_texts)
    for i, key in enumerate(keys):
        group = [j for j, k in enumerate(keys) if k == key]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(group), len(group), i == max(group))
        assert got[i]["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()
    assert exact_dedup.drop_copies(table(spark, odd_texts)).count() == len(set(keys))


def test_codec_equals_the_tokenizers_library(spark, odd_texts):
    reference, codec = Tokenizer.from_file(VOCABULARY), bpe.codec_of(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(1)
    pieces = ["a", "aa", " ", "  ", "\n", "é", "日本", "😀", "the", "'s", "'LL", "1", "²", "_", "!", "<|endoftext|>", "\x00", "ing", " ", "́"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
    for r in bpe.round_trips(table(spark, odd_texts), VOCABULARY).collect():
        assert r["decoded"] == (odd_texts[r["doc_id"]] or "")


def test_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(100):
        lengths = [rng.randint(1, 64) for _ in range(rng.randint(1, 150))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fit = min((r for r in rooms if r >= n), default=None)
            if fit is not None:
                rooms.remove(fit)
            rooms.append((64 if fit is None else fit) - n)
        used, left = Counter(), Counter(lengths)
        steps = sorted(packing.plan_sequences(left, 64))
        for step, after in zip(steps, [*steps[1:], (0,)], strict=True):
            n, rank, first, each, _ = step
            end = after[1] if after[0] == n else left[n]
            for k in range(rank, end):
                used[first + (k - rank) // each] += n
        assert sorted(64 - n for n in used.values()) == sorted(rooms)


def test_packed_pieces_hold_every_token_once(spark, odd_texts):
    rows = packing.pack_documents(table(spark, odd_texts), VOCABULARY, capacity=256).collect()
    reference, docs, sequences = Tokenizer.from_file(VOCABULARY), {}, {}
    for r in rows:
        docs.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(odd_texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(docs[i], key=lambda r: r["piece"])
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 256 for r in pieces[1:])
        for r in pieces:
            assert r["ids"] == ids[r["start"] : r["start"] + r["length"]].tolist()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_checksums_are_of_the_packed_ids(spark, sf0001):
    pieces = {(r["doc_id"], r["piece"]): r for r in packing.pack_documents(read_table(spark, sf0001, "documents"), VOCABULARY).collect()}
    rows = queries.packed_sequences(spark, sf0001).collect()
    assert len(rows) == len(pieces) > 0
    assert all(r["ids_crc32"] == zlib.crc32(np.array(pieces[r["doc_id"], r["piece"]]["ids"], "<u4").tobytes()) for r in rows)


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        words = sentence(rng, 200).split()
        texts.append(" ".join(words))
        for _ in range(3):
            edited = list(words)
            edited[rng.randrange(200)] = "changed"
            texts.append(" ".join(edited))
    shared = sentence(rng, 80)
    texts += [f"{sentence(rng, 100)} {shared}" for _ in range(30)] + ["", None, "???", "", "one two", "One, two!"]
    got = {r["doc_id"]: r["class_id"] for r in near_dups.near_duplicates(table(spark, texts)).collect()}
    assert all(got[i] == i - i % 4 for i in range(160))
    assert all(got[i] == i for i in range(160, 194))
    assert got[194] == got[195] == 194


def test_languages_by_held_out_accuracy(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "ro", "ti"], "bb": ["ße", "über", "sch"], "cc": ["кот", "да", "не"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang) for i, lang in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id % 4 > 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, profiles).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    none = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 ?!", None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language.identify_languages(none, profiles).collect()} == {"und"}
    assert language.drop_undetermined(docs.union(none), profiles).count() == len(rows)
    assert language.learn_profiles(none).languages == []


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    toxic = [rng.random() < 0.3 for _ in range(600)]
    docs = table(spark, [sentence(rng, 30) + (" vilewordy" + rng.choice(["", "s", "ed"]) if t else "") + " end" for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 5] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == t for i, t in enumerate(toxic))
    assert toxicity.drop_toxic(docs, model).count() == toxic.count(False)
    assert toxicity.learn_toxicity(docs, labels.limit(0)).bias == 0


def test_license_phrases_and_notices(spark):
    texts = ["MIT License. mit,license", "Released under\nthe MIT License", "x\nLicensed under CC BY-NC 4.0.\ny", "GNU general public license v3", "licensed under it", None, "", "mit licensee", "MİT License"]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert [[p["at"] for p in got[i]["places"]] for i in range(9)] == [[0, 2], [3], [], [1], [], [], [], [], []]
    assert [got[i]["n_words"] for i in range(9)] == [4, 5, 9, 5, 3, 0, 0, 2, 2]
    assert [m["label"] for m in got[2]["matches"]] == ["cc-by-nc"]


def test_notices_of_other_licences_and_loose_words_are_not_taken_for_one(spark):
    texts = {
        "Released under the Apache license.": [],
        "The album was released under the new label, and the critics wanted the license back.": [],
        "Licensed under CC BY 4.0.": ["cc-by"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
        "Released " + "word " * 20 + "under the MIT " + "word " * 20 + "license": [],
        "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.": ["apache", "mit"],
        "Licensed under CC BY 4.0.\n\nLicensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    }
    got = {r["doc_id"]: sorted(m["label"] for m in r["matches"]) for r in license_scan.scan_licenses(table(spark, list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_notices_equal_a_search_of_every_run_of_words(spark):
    notices = {"x": ["alpha beta GAMMA delta epsilon"], "y": ["beta ZETA eta", "ZETA THETA iota kappa alpha beta"]}
    rng = random.Random(9)
    words = sorted({w.lower() for texts in notices.values() for t in texts for w in t.split()}) + ["other", "more"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 25))) for _ in range(300)]
    got = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in license_scan.scan_licenses(table(spark, texts), notices=notices).collect()}
    for i, text in enumerate(texts):
        here, want = text.split(), set()
        for label, wordings in notices.items():
            for wording in wordings:
                every, telling, n = set(wording.lower().split()), {w.lower() for w in wording.split() if w.isupper()}, len(wording.split())
                runs = [set(here[a : a + n + n // 4]) & every for a in range(len(here))]
                want |= {label for run in runs if telling <= run and len(run) >= 0.8 * len(every)}
        assert got[i] == want, text


def test_wrapped_notices_are_found_with_their_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n#\n# are met:"
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License"
    far = "Released\n" + "some other words\n" * 9 + "under the mit"
    texts = [f"Title\n\n{mit}\nEnd", bsd, f"{gpl}\n\nmore\n{gpl.replace(chr(10), ' ')}", far]
    got = {r["doc_id"]: [(m["label"], m["share"], m["first_line"], m["last_line"]) for m in r["matches"]] for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert got == {0: [("mit", 1.0, 2, 3)], 1: [("bsd", 1.0, 0, 3)], 2: [("gpl", 1.0, 0, 1), ("gpl", 1.0, 4, 4)], 3: []}


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    assert exact_dedup.copies(docs).count() == near_dups.near_duplicates(docs).count() == 0
    assert packing.pack_documents(docs, VOCABULARY).count() == license_scan.scan_licenses(docs).count() == 0


def test_every_place_similar_to_a_notice_is_found(spark):
    notices = {"x": ["alpha beta GAMMA delta epsilon"], "y": ["beta ZETA eta", "ZETA THETA iota kappa alpha beta"]}
    rng = random.Random(4)
    words = sorted({w.lower() for texts in notices.values() for t in texts for w in t.split()}) + ["other"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += ["alpha beta delta epsilon", "alpha beta gamma delta epsilon " * 3]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(table(spark, texts), notices=notices).collect()}
    for i, text in enumerate(texts):
        here = text.split()
        for label, wordings in notices.items():
            for wording in wordings:
                every, n = set(wording.lower().split()), len(wording.split())
                for a in range(len(here)):
                    run = here[a : a + n + n // 4]
                    if here[a] in every and len(set(run) & every) >= 0.8 * len(every):
                        assert any(m["label"] == label and m["first_word"] < a + len(run) and m["last_word"] >= a for m in got[i]["similar"]), text
    assert [(m["label"], m["share"]) for m in got[300]["similar"]] == [("x", 0.8)] and not got[300]["matches"]
    assert [(m["first_word"], m["last_word"]) for m in got[301]["matches"]] == [(0, 4), (5, 9), (10, 14)]


def test_candidate_pairs_grow_with_the_documents_not_with_their_square(spark):
    n = 300
    sketch, profile = np.arange(near_dups.SAMPLES, dtype=np.uint32), np.full(near_dups.PARTS, 10, np.uint32)
    ids, visits = np.arange(n), np.arange(n) > 0

    def named(best_only: bool) -> list[tuple[int, int]]:
        pairs = []
        for key in near_dups.band_keys(sketch)[0]:
            columns = {"band": np.full(n, key), "block": np.zeros(n, np.int32), "id": ids, "root": ids, "visits": visits, "sketch": [sketch.tobytes()] * n, "profile": [profile.tobytes()] * n}
            for found in near_dups._rivals(0.8, best_only)(iter([pa.record_batch(columns)])):
                pairs += zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)
        return pairs

    assert 0 < len(named(best_only=True)) < n
    assert sorted(named(best_only=False)) == [(a, b) for a in range(n) for b in range(a)]
