"""Calendar features of a bar's label time (F1), with no time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """0 for Monday up to 6 for Sunday (Spark's ``weekday``)."""
    return F.weekday(ts).cast("int")


def standin_probability(ts: Column) -> Column:
    """A fixed, model-free probability from the bar time: ((hour*7 + minute*31) mod 100) / 100.

    It predicts nothing; it lets the strategy operators run without a fitted model.
    """
    return ((F.hour(ts) * 7 + F.minute(ts) * 31) % 100).cast("double") / 100.0
