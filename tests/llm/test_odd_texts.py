"""Texts that once broke an operator, and the whole pipeline over odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from txnscope.llm import exact_dedup, near_dups, packing
from txnscope.llm.html_text import PageModel, parse_page
from txnscope.llm.labelled_pages import labelled_pages

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_a_run_of_two_million_spaces_is_packed(spark):
    text = "start" + " " * 2_000_000 + "end"
    rows = packing.pack_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"), VOCABULARY).collect()
    got = [i for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])) for i in r["ids"]]
    reference = Tokenizer.from_file(VOCABULARY)
    assert got == [*reference.encode(text, add_special_tokens=False).ids, 0, *reference.encode("short", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("source", ["<p title=it's>First</p><p>Second</p>", "<p title='a>b'>First</p><p>Second</p>", '<p title= "a>b" x=\'>\'>First</p><p class=a"b>Second</p>'])
def test_quotes_in_attributes_lose_no_text(source):
    assert [text for _, text in parse_page(source).blocks] == ["First", "Second"]


def test_deeply_nested_pages_are_read_in_seconds():
    began = time.monotonic()
    text = PageModel(labelled_pages()).texts(["<div>" * 100_000 + "<p>deep</p>" + "</div>" * 50_000 + "<article><p>more</p>"])
    assert len(text) == 1 and time.monotonic() - began < 60


def test_rows_without_an_id_stay_and_repeated_rows_leave_one(spark):
    rng = random.Random(7)
    long = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200))
    rows = [(None, "One text."), (None, "Another text."), (3, "Same."), (3, "Same."), (3, "Different."), (None, "SAME."), (None, long), (8, long + " more")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, _row string").repartition(3)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["text"].lower() for r in kept.collect()) == sorted({t.lower() for _, t in rows})
    apart = sorted(r["text"].lower() for r in near_dups.drop_near_duplicates(kept).collect())
    assert len(apart) == 5 and sum(t.startswith(long) for t in apart) == 1


def test_pipeline_over_odd_documents(spark, tmp_path):
    rng = random.Random(8)

    def text(n=60):
        return " ".join("".join(rng.choices(["ka", "ro", "ti", "mu"], k=3)) for _ in range(n)) + "."

    good = [text() for _ in range(60)]
    rows = [(i, t, "aa") for i, t in enumerate(good)] + [(i, good[0], "aa") for i in range(100, 140)]
    rows += [(200, None, "aa"), (201, "", None), (202, "12 !?", "aa"), (None, text(), None), (203, text(30_000), "aa"), (59, good[59], "aa")]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r["doc_id"] for r in pieces if r["doc_id"] is not None} & set(range(60))) in (list(range(60)), list(range(1, 60)))
    assert sum(r["piece"] == 0 for r in pieces) == 62 and {r["doc_id"] for r in pieces} >= {None, 203}
    filled = {}
    for r in pieces:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= packing.SEQUENCE_LENGTH
