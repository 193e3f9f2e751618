"""Cent rounding and two-decimal text."""

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordlake.functions.money import money_text, round_money

VALUES = [0.125, 1.015, 0.575, 2.675, 1.005, 12344415.435, -1.015, 0.0, 123.455, 1e-7, 99999999.995, 5.0]


def test_round_money_matches_numpy_rint(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got == [float(np.rint(v * 100) / 100) for v in VALUES]


def test_money_text_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    got = [r[0] for r in df.select(money_text("x")).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for v in VALUES]
    want = ["0.00" if w == "-0.00" else w for w in want]
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_money_text_random(spark, seed):
    rng = np.random.default_rng(seed)
    values = [round(float(v), 3) for v in rng.uniform(-5e4, 5e6, 2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(money_text("x")).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for v in values]
    want = ["0.00" if w == "-0.00" else w for w in want]
    assert got == want


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(money_text("x"), round_money(F.col("x"))).first() == (None, None)
