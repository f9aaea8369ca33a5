"""Vector codes, conversation repair and quality scores against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from txnscope.llm import conversations, quality, vector_codes

SOUND = re.compile("(s?(ua)+)?")


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(1)
    for n, k, size, spread in ((200, 16, 8, 5), (200, 16, 1, 3), (50, 1, 4, 100), (300, 16, 8, 1 << 27)):
        parts, entries = rng.integers(-spread, spread, (n, size)), rng.integers(-spread, spread, (k, size))
        entries[k // 2] = entries[0]
        distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        index, best = vector_codes.nearest_entries(parts, entries)
        assert (index == distances.argmin(1)).all() and (best == distances.min(1)).all()


def plain_codes(rows, parts, entries, rounds):
    """Codebook refinement in plain Python integers."""
    size = len(rows[0][1]) // parts
    whole = {i: [[int(np.floor(4096 * x)) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for i, v in rows}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in whole.values():
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for e, found in members.items():
                books[p][e] = [sum(c) // len(found) for c in zip(*found)]
    return {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in whole.items()}, books


def test_codes_equal_plain_refinement_however_rows_are_spread(spark):
    rng = np.random.default_rng(2)
    rows = [(i * 3, (rng.standard_normal(12) * 0.2).tolist(), i % 4 or None) for i in range(150)]
    want, books = plain_codes([r[:2] for r in rows], 4, 6, 3)
    odd = [(1, None, 1), (2, [0.1] * 11 + [float("nan")], 1), (4, [0.1] * 11 + [float("inf")], 1), (5, [0.1] * 11 + [None], 1), (7, [0.5] * 3, 9), (8, [], 9)]
    for parts in (1, 7):
        table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(parts)
        exact = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(parts)
        assert vector_codes.encode_vectors(table, parts=4, entries=6, rounds=3)[0].count() == 152
        codes, found = vector_codes.encode_vectors(exact, parts=4, entries=6, rounds=3)
        assert found.tolist() == books
        got = {r["vec_id"]: r for r in vector_codes.with_label_errors(codes).collect()}
        assert set(got) == set(want) | {7, 8} and got[7]["indexes"] is got[7]["error"] is got[8]["indexes"] is None
        labels = {i: label for i, _, label in rows}
        totals = {k: sum(d for i, found in want.items() if labels[i] == k for d, _ in found) for k in set(labels.values())}
        for i, found in want.items():
            assert (got[i]["indexes"], got[i]["error"]) == ([e for _, e in found], sum(d for d, _ in found))
            assert got[i]["label_error"] == totals[labels[i]]


def test_rare_labels_get_their_totals_too(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "LARGE_LABEL", 2)
    rows = [(i, [float(i), 0.0], "hot" if i % 2 else f"rare{i % 7}") for i in range(60)] + [(100, [1.0, 1.0], None)]
    codes, _ = vector_codes.encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), parts=2, entries=2)
    got = vector_codes.with_label_errors(codes).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["label_error"] == sum(x["error"] for x in got if x["label"] == r["label"])


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [0.5, 0.25, 1.0], None), (2, [0.5, 0.25, 1.0], None)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(few, parts=2)
    assert [(r["indexes"], r["error"]) for r in codes.collect()] == [([0, 0], 0)] * 2 and books.shape == (2, 2, 2)
    none, _ = vector_codes.encode_vectors(few.limit(0))
    assert vector_codes.with_label_errors(none).count() == 0


def cheapest_audit(turns):
    """Every sequence of edits with at most four inserted turns, for (role initial, must go, truncated) turns."""
    best = []

    def edit(i, roles, cost, audit, spare):
        if best and cost > best[0][0]:
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            best[:] = [min([(cost, audit), *best])]
        if spare:
            for role in "ua":
                edit(i, roles + role, cost + 2, audit + "I", spare - 1)
        if i < len(turns):
            role, gone, cut = turns[i]
            edit(i + 1, roles, cost + 3, audit + "D", spare)
            if not gone:
                edit(i + 1, roles + role, cost + cut, audit + "K", spare)
                edit(i + 1, roles + "u", cost + 2 + cut, audit + "R", spare)
                edit(i + 1, roles + "a", cost + 2 + cut, audit + "R", spare)

    edit(0, "", 0, "", 4)
    return best[0]


@pytest.mark.parametrize("modulus", [conversations.HASH_MODULUS, 3])
def test_audits_equal_a_full_search_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(conversations, "HASH_MODULUS", modulus)
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("uuaasx"), rng.random() < 0.25, int(rng.random() < 0.3)) for _ in range(rng.randint(0, 5))]
        repair = conversations.Repair()
        for turn in turns:
            repair.add(*turn)
        cost, end = repair.finish()
        assert (cost, end.letters()) == cheapest_audit(turns)


def chat(rng, n):
    texts = ["Hello there.", "Is it?", "no end", "", " \t", "Fine!  ", "Again."]
    return [(rng.choice([None, 0, *range(12)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice([*texts, f"Number {rng.random()}."])) for _ in range(n)]


def test_repaired_conversations_are_sound_and_reported(spark):
    rng = random.Random(4)
    talks = {i: chat(rng, rng.randint(1, 9)) for i in range(80)} | {None: [(0, "user", "Hi."), (1, "assistant", "Hi!")]}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    asked = spark.createDataFrame([(i,) for i in [*talks, 500]], "conv_id long")
    reports = {r["conv_id"]: r for r in conversations.repair_reports(table, asked).collect()}
    repaired = {}
    for r in conversations.repair_conversations(table).where("report is null").collect():
        repaired.setdefault(r["conv_id"], []).append((r["position"], r["role"], r["text"]))
    assert set(reports) == set(asked.toPandas()["conv_id"].astype(object).where(lambda x: x.notna(), None))
    assert (reports[500]["cost"], reports[500]["audit"], reports[500]["repaired_sha256"]) == (0, "", hashlib.sha256().hexdigest())
    assert (reports[None]["cost"], reports[None]["audit"]) == (0, "KK")
    for i, turns in talks.items():
        ordered = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in turns))
        seen, faults, edits = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
        for _, _, role, text in ordered:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            edits.append((role[0], fault in ("blank", "duplicate"), int(fault == "truncated")))
        known = [t for given, t, _, _ in ordered if given]
        report = reports[i]
        assert {k: report[k] for k in faults} == faults
        assert report["gaps"] == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert report["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(edits, edits[1:]))
        if len(edits) <= 5:
            assert (report["cost"], report["audit"]) == cheapest_audit(edits)
        got = sorted(repaired.get(i, []))
        assert [p for p, _, _ in got] == list(range(len(got))) and SOUND.fullmatch("".join(role[0] for _, role, _ in got))
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in got).encode()).hexdigest()


def test_long_conversations_pass_on_settled_turns():
    rng = random.Random(5)
    rows = [(1, k, rng.choice(["user", "assistant"]), f"Text {k}.", k) for k in range(3000)]
    whole, early = list(conversations._repaired(rows, 10**9)), list(conversations._repaired(rows, 16))
    assert whole == early
    talk = conversations.Conversation()
    for _, *row in rows:
        talk.add(*row)
    assert talk.repair.settled().depth > 2900


def test_quality_is_learned_from_good_texts_alone(spark):
    rng = random.Random(6)

    def text(good):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(80)]
        return " ".join(words).capitalize() + "." if good else " ".join(w + rng.choice(["$$$", "%%%"]) for w in words)

    good = [rng.random() < 0.7 for _ in range(3000)]
    docs = spark.createDataFrame([(i, text(g), "k") for i, g in enumerate(good)] + [(9000, None, "k"), (None, "Some words.", "k")], "doc_id long, text string, web string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 3 == 0 and g] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    assert abs(model.prior - 0.7) < 0.06
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 3002 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == g for i, g in enumerate(good))
    none = quality.learn_quality(docs.limit(0), labels.limit(0))
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
