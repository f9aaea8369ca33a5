"""Reasons, narratives and triage reports recomputed in Python from attributions, inputs and scores."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from txnscope.plans import jobs, modeling, profiling, triage
from txnscope.sources.tables import labelled_rows


def rounded(x: float, digits: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def test_metric_tables_count_their_rows_and_replace_each_other(spark, sf0001, tmp_path):
    first, second = ({r["table_name"]: r["n_rows"] for r in jobs.write_metric_tables(spark, sf0001, str(tmp_path)).collect()} for _ in range(2))
    assert first == second and first["explainability_job"] == 31 and first["evaluate_scores"] == 3 and first["compare_policies"] == 15
    table = jobs.PublishedTable(spark, str(tmp_path / "curves_by_model"))
    assert len(table.paths()) == 1 and table.read().count() == first["curves_by_model"]


def test_samples_are_exact_and_the_same_however_rows_are_spread(spark, sf001, monkeypatch):
    rows = labelled_rows(spark, sf001)
    classes = {r["txn_id"]: r["Class"] for r in rows.select("txn_id", "Class").collect()}
    first = {r["txn_id"]: r["Class"] for r in modeling.sample_n_rows(spark, sf001).collect()}
    assert len(first) == 1500 and all(classes[t] == c for t, c in first.items())
    monkeypatch.setattr(modeling, "labelled_rows", lambda *_: rows.repartition(13))
    assert {r["txn_id"]: r["Class"] for r in modeling.sample_n_rows(spark, sf001).collect()} == first


def test_approximate_quartiles_are_close(spark, sf001):
    rows = labelled_rows(spark, sf001).select("Class", "Amount", "Time").toPandas()
    got = profiling.approx_describe_by_class(spark, sf001).collect()
    assert {(r["Class"], r["feature"]) for r in got} == {(c, f) for c in (0, 1) for f in ("Amount", "Time")}
    for r in got:
        values = np.sort(rows.loc[rows["Class"] == r["Class"], r["feature"]].to_numpy())
        assert r["n"] == len(values)
        for q in (25, 50, 75):
            low, high = (np.searchsorted(values, r[f"q{q}"], side) for side in ("left", "right"))
            assert low < high and low - 0.01 * len(values) <= q / 100 * len(values) <= high + 0.01 * len(values) + 1
