"""Bar versions in any order and batching, and batches that run again."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from barlens.operators import versions as V
from barlens.plans import cleaning as P
from barlens.sources import tables as T


def same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


@pytest.mark.parametrize("batches", [1, 4])
def test_any_batching_gives_the_current_versions(spark, odd_dir, tmp_path, batches):
    raw = T.raw_bars(spark, odd_dir)
    part = F.pmod(F.xxhash64(*raw.columns, F.lit(batches)), F.lit(batches))
    path = f"{tmp_path}/bars"
    for k in range(batches):
        V.upsert_bars(spark, raw.where(part == k), k, path)
    assert_same_rows(V.current_bars(spark, path), P.LATEST_BAR_VERSIONS_SQL, odd_dir)
    V.upsert_bars(spark, raw.where(part == batches - 1), batches - 1, path)
    assert_same_rows(V.current_bars(spark, path), P.LATEST_BAR_VERSIONS_SQL, odd_dir)


LINE = "symbol string, feed_id long, ts timestamp_ntz, open float, high float, low float, close float, volume float, file_id long, loaded_at timestamp_ntz"
DAY = dt.datetime(2024, 1, 2)


def lines(spark, *rows):
    """Lines of one bar a day: (day, close, file and landing hour)."""
    return spark.createDataFrame([(" aaabbb", 1, DAY + dt.timedelta(days=d), 1.0, None, 1.0, c, 5.0, f, DAY + dt.timedelta(days=9, hours=f)) for d, c, f in rows], LINE)


def test_a_batch_that_stopped_halfway_finishes_on_the_next_run(spark, tmp_path):
    path, first, second = f"{tmp_path}/bars", lines(spark, (0, 1.0, 1), (1, 1.0, 1)), lines(spark, (0, 2.0, 2), (1, 2.0, 2), (2, 2.0, 2))
    V.upsert_bars(spark, first, 0, path)
    V.upsert_bars(spark, second.where("day(ts) = 2"), 1, path)  # only the first day was replaced before the stop
    V.upsert_bars(spark, second, 1, path)
    got = {r.ts.day: (r.close, r.versions, r.files) for r in V.current_bars(spark, path).collect()}
    assert got == {2: (2.0, 2, 2), 3: (2.0, 2, 2), 4: (2.0, 1, 1)}


def test_history_has_a_row_per_change(spark):
    nan = float("nan")
    got = V.version_history(lines(spark, (0, nan, 1), (0, None, 2), (0, 0.0, 3), (0, -0.0, 4), (0, 3.0, 5), (0, 4.0, 5), (0, 0.0, 6)).repartition(4)).orderBy("version").collect()
    assert [(r.version, r.close, r.file_id, r.known_from.hour, r.known_to and r.known_to.hour) for r in got] == [
        (1, None, 1, 1, 3), (2, 0.0, 3, 3, 5), (3, 4.0, 5, 5, 6), (4, 0.0, 6, 6, None)]
    assert got[0].symbol == "AAABBB" and got[0].high is None
