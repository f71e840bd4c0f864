"""Text forms of numbers for files that people and spreadsheets read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back to the same double.

    Spark's own text form of a double is the shortest one that reads back exactly, but it
    switches to ``d.dddE±n`` for very small and very large values; those are rewritten by
    moving the decimal point.  NULL stays NULL.
    """
    s = x.cast("double").cast("string")
    m = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits = F.concat(F.regexp_extract(s, r"(\d)\.(\d+)E", 1), F.regexp_extract(s, r"(\d)\.(\d+)E", 2))
    point = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int") + 1
    n = F.length(digits)
    shifted = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
               .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
               .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."),
                                   F.substring(digits, point + 1, n))))
    return F.when(m != "", F.concat(sign, shifted)).otherwise(s)
