"""Live tables against full rebuilds: arrival batches with a stop and a repeated batch, and a restarted stream."""

from __future__ import annotations

import datetime as dt
import tempfile

from barlens.operators import clean as C
from barlens.plans import ingest as IN
from barlens.sources import tables as T


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


RAW = "symbol string, feed_id long, ts timestamp_ntz, open float, high float, low float, close float, volume float, file_id long, loaded_at timestamp_ntz"
DAY = dt.datetime(2024, 1, 2)


def _lines(spark, file_id: int, loaded: dt.datetime, closes: list[float], symbol: str = "AAABBB"):
    """Made-up bars of one file, a minute apart."""
    rows = [(symbol, 1, DAY + dt.timedelta(minutes=i), c, c, c, c, 1.0, file_id, loaded) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, RAW)


def _catalogue(spark):
    return spark.createDataFrame([("AAABBB", dt.datetime(2020, 1, 1)), ("CCCDDD", dt.datetime(2020, 1, 1))], "symbol string, listed_at timestamp_ntz")


def test_file_that_lands_after_its_cut_was_recorded(spark):
    root, inst = tempfile.mkdtemp(prefix="late-"), _catalogue(spark)
    cuts = [DAY + dt.timedelta(days=d) for d in (2, 4)]
    files = spark.createDataFrame([(i, cuts[0] - dt.timedelta(hours=i)) for i in (1, 2)], "file_id long, received_at timestamp_ntz")
    first, late = (_lines(spark, i, cuts[0] - dt.timedelta(hours=i), [1.0, 2.0], s) for i, s in ((1, "AAABBB"), (2, "CCCDDD")))
    assert IN.ingest_batches(spark, first, files.where("file_id = 1"), inst, cuts[:1], root).count() == 1
    got = IN.ingest_batches(spark, first.union(late), files, inst, cuts, root)
    _same(got, C.clean_bars(first.union(late), inst).select(*C.CLEAN_COLUMNS))
    assert got.count() == 2
