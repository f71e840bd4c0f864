"""Looking ahead in a series that is stored in chunks, and the trades found that way."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from barlens import series as S


def test_later_rows_are_found_across_short_chunks(spark):
    # chunks of one to four rows, so the third row after may lie several chunks ahead
    sizes = {"A": [1, 1, 4, 1, 2, 1], "B": [3], "C": [1]}
    rows, at = [], 0
    for symbol, chunks in sizes.items():
        for chunk, size in enumerate(chunks):
            for _ in range(size):
                rows.append((1, symbol, at, chunk, None if at % 5 == 4 else float(at)))
                at += 1
    df = spark.createDataFrame(rows, "feed_id long, symbol string, ts long, _chunk int, close double")
    w = Window.partitionBy("symbol").orderBy("ts")
    got = S.with_later(df, S.BAR_KEYS, ["ts", "close"], [1, 3])
    want = df.withColumns({f"_later{p}": F.lead(F.struct("ts", "close"), p).over(w) for p in (1, 3)})
    assert sorted(got.select("ts", "_later1", "_later3").collect(), key=lambda r: r.ts) == want.select("ts", "_later1", "_later3").orderBy("ts").collect()
