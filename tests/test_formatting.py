"""Plain decimal text of doubles reads back to the same double and never uses an exponent."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlens.functions.formatting import plain_decimal

VALUES = [1e-5, 1.2345e-12, -3.5e-9, 1e10, 1.7976931348623157e308, -2.5e7, 123.456, 0.0, -0.0,
          float("inf"), float("-inf"), None, 5e-324, 1234567.0, 0.001, 1 / 3]


def test_plain_decimal_round_trips(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    rows = df.select("x", plain_decimal(F.col("x")).alias("t")).collect()
    assert len(rows) == len(VALUES)
    for r in rows:
        if r.x is None:
            assert r.t is None
            continue
        assert "E" not in r.t
        assert float(r.t) == r.x
