"""Ingest, validation and profiles on the odd table (nulls, NaN, repeated rows and ids) against pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from txnscope.operators import profile as PR
from txnscope.schema import COMPONENTS
from txnscope.sources.tables import ingest, labelled_rows, read_transactions, table_path


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def raw_pd(odd_dir) -> pd.DataFrame:
    return pd.read_parquet(table_path(odd_dir, "card_txns"))


def valid_mask(df: pd.DataFrame) -> pd.Series:
    ok = df["Class"].isin([0, 1]) & df["Time"].notna() & df["Amount"].notna()
    for c in COMPONENTS:
        ok &= df[c].notna()
    return ok


def test_ingest_keeps_each_valid_id_once(spark, odd_dir, raw_pd):
    clean, quarantine = ingest(read_transactions(spark, table_path(odd_dir, "card_txns")))
    ids = [r[0] for r in clean.select("txn_id").collect()]
    assert len(ids) == len(set(ids))
    once = raw_pd.drop_duplicates("txn_id")
    assert set(ids) == set(once.loc[valid_mask(once), "txn_id"])
    assert quarantine.count() == int((~valid_mask(once)).sum())


def test_class_balance_and_hourly_rate_match_pandas(spark, odd_dir, raw_pd):
    rows = labelled_rows(spark, odd_dir)
    once = raw_pd.drop_duplicates("txn_id")
    ref = once[valid_mask(once)]
    cb = PR.class_balance(rows).first()
    assert (cb["n_legit"], cb["n_fraud"]) == (int((ref.Class == 0).sum()), int((ref.Class == 1).sum()))
    assert cb["imbalance_ratio"] == pytest.approx(cb["n_legit"] / cb["n_fraud"])
    hourly = {r["bucket"]: r for r in PR.hourly_fraud_rate(rows).collect()}
    buckets = (np.floor(ref.Time / 3600) % 48).astype(int)
    for b, g in ref.groupby(buckets):
        assert hourly[b]["n_total"] == len(g)
        assert hourly[b]["fraud_rate"] == pytest.approx(100.0 * g.Class.sum() / len(g))
    assert len(hourly) == buckets.nunique()


def test_describe_by_class_matches_pandas(spark, odd_dir, raw_pd):
    rows = labelled_rows(spark, odd_dir)
    once = raw_pd.drop_duplicates("txn_id")
    ref = once[valid_mask(once)]
    got = {(r["Class"], r["feature"]): r for r in PR.describe_by_class(rows).collect()}
    for (c, f), r in got.items():
        x = ref.loc[ref.Class == c, f].astype(float)
        assert r["n"] == len(x)
        assert r["mean"] == pytest.approx(round(x.mean(), 2), abs=0.011)
        assert r["q50"] == pytest.approx(round(float(np.quantile(x, 0.5)), 2), abs=0.011)
        if len(x) > 1:
            assert r["std"] == pytest.approx(round(x.std(ddof=1), 2), abs=0.011)
