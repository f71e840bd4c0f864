"""Made-up bars: random walks of a few series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

STEPS = {"1min": 83, "5min": 115}


def random_walks(spark: SparkSession, timeframes, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bars of three series per timeframe, one of them sparse; minutes between bars are far apart to keep tables small."""
    rng, rows = random.Random(4), []
    for timeframe in timeframes:
        for symbol in ("AAA", "BBB", "CCC"):
            price, ts = 100.0, start
            while ts < end:
                price += rng.gauss(0, 0.3)
                rows.append((timeframe, 1, symbol, ts, price, price + 0.1, price - 0.1, price, 1.0))
                ts += dt.timedelta(minutes=STEPS[timeframe] * (9 if symbol == "CCC" else 1))
    return spark.createDataFrame(rows, "timeframe string, feed_id long, symbol string, ts timestamp_ntz, open float, high float, low float, "
                                       "close float, volume float")
