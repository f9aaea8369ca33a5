"""Laws of the scoring, attribution and triage queries on the stored tables, checked by
brute force in pandas where no reference SQL states the result."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnscope.functions.features import hour_of_day
from txnscope.operators import boosting as B
from txnscope.plans import  modeling, triage
from txnscope.sources.tables import labelled_rows


def test_out_of_fold_scores_cover_every_row_once(spark, sf0001, tmp_path):
    rows = labelled_rows(spark, sf0001)
    oof = modeling.out_of_fold_scores(spark, rows, B.leafwise(n_trees=5), str(tmp_path / "cv"), k=3)
    assert oof.count() == rows.count()
    assert oof.select("txn_id").distinct().count() == rows.count()
    assert oof.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_hour_of_day_is_fractional_and_non_negative(spark):
    df = spark.createDataFrame([(0.0,), (3599.0,), (86400.0 + 5400.0,), (-1800.0,)], "t double")
    got = [r[0] for r in df.select(hour_of_day(F.col("t"))).collect()]
    assert got == pytest.approx([0.0, 3599 / 3600, 1.5, 23.5])
