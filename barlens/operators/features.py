"""Rolling features and forward labels over ordered series (W2-W10, F1).

Windows count rows, not time, and reach across gaps.  Two feature sets exist:

* training (prior): mean and population deviation of the ``n`` closes *before* a bar, the
  z-score against them, and the plain mean true range of the ``n`` prior bars;
* scoring (trailing): mean and sample deviation of the last ``n`` closes *including* the
  bar, and the z-score against them; the scoring jobs call that deviation ``atr``.

Everything runs through ``series.over_blocks``, so a long series is split into row blocks
with copied overlap instead of one task per series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S
from barlens.functions.calendar import day_of_week, hour_of

PRIOR = {"prior_mean", "prior_std", "zscore_prior"}
TRAILING = {"rolling_mean", "rolling_volatility", "zscore_trailing"}
RANGE = {"true_range", "average_true_range"}
CALENDAR = {"hour": hour_of, "day_of_week": day_of_week}
ALL_FEATURES = PRIOR | TRAILING | RANGE | {"log_return", "target", "label_known"} | set(CALENDAR)


def _reach(features: set[str], n: int, h: int) -> tuple[int, int]:
    back = 0
    if features & {"log_return", "true_range"}:
        back = max(back, 1)
    if features & PRIOR:
        back = max(back, n)
    if features & TRAILING:
        back = max(back, n - 1)
    if "average_true_range" in features:
        back = max(back, n + 1)
    ahead = h if features & {"target", "label_known"} else 0
    return back, ahead


def add_features(bars: DataFrame, keys: Sequence[str], features: Iterable[str], n: int = 20, h: int = 10,
                 sequenced: bool = False, block_rows: int = S.DEFAULT_BLOCK_ROWS,
                 keep_block: bool = False) -> DataFrame:
    """Add the named feature columns to ``bars`` (needs ``ts`` and ``close``; ranges need ``high``/``low``).

    ``n`` is the rolling window in rows and ``h`` the label horizon.  One row out per row in.
    Features of a bar's own time need no neighbours, so the series are not numbered for them alone.
    """
    keys = list(keys)
    wanted = set(features)
    unknown = wanted - ALL_FEATURES
    if unknown:
        raise ValueError(f"unknown features {sorted(unknown)}")
    if n < 2 and wanted & (PRIOR | TRAILING | {"average_true_range"}):
        raise ValueError("rolling window needs n >= 2")
    if not sequenced and not keep_block and wanted <= set(CALENDAR):
        return bars.withColumns({name: CALENDAR[name](F.col("ts")) for name in sorted(wanted)}) if wanted else bars
    d = bars if sequenced else S.sequence(bars, keys)
    back, ahead = _reach(wanted, n, h)

    def build(df: DataFrame, w: Window) -> DataFrame:
        close = F.col("close").cast("double")
        prior = w.rowsBetween(-n, -1)
        trail = w.rowsBetween(-(n - 1), 0)
        cols = {}
        if wanted & PRIOR:
            cols["prior_mean"] = S.full(F.avg, close, prior, n)
            cols["prior_std"] = S.full(F.stddev_pop, close, prior, n)
        if wanted & TRAILING:
            cols["rolling_mean"] = S.full(F.avg, close, trail, n)
            cols["rolling_volatility"] = S.full(F.stddev_samp, close, trail, n)
        if wanted & ({"log_return"} | RANGE):
            cols["_pc"] = F.lag(close, 1).over(w)
        if wanted & {"target", "label_known"}:
            ahead_close = F.lead(close, h).over(w)
            cols["target"] = F.when(ahead_close < close, 1).otherwise(0).cast("int")
            cols["label_known"] = ahead_close.isNotNull()
        out = df.withColumns(cols) if cols else df
        derived = {}
        if "zscore_prior" in wanted:
            derived["zscore_prior"] = F.when(F.col("prior_std") > 0,
                                             (close - F.col("prior_mean")) / F.col("prior_std"))
        if "zscore_trailing" in wanted:
            derived["zscore_trailing"] = F.when(F.col("rolling_volatility") != 0,
                                                (close - F.col("rolling_mean")) / F.col("rolling_volatility"))
        if "log_return" in wanted:
            derived["log_return"] = F.when((close > 0) & (F.col("_pc") > 0), F.ln(close / F.col("_pc")))
        if wanted & RANGE:
            hi, lo, pc = F.col("high").cast("double"), F.col("low").cast("double"), F.col("_pc")
            derived["true_range"] = F.when(pc.isNotNull(), F.greatest(hi - lo, F.abs(hi - pc), F.abs(lo - pc)))
        derived |= {name: of(F.col("ts")) for name, of in CALENDAR.items() if name in wanted}
        out = out.withColumns(derived) if derived else out
        if "average_true_range" in wanted:
            out = out.withColumn("average_true_range", S.full(F.avg, F.col("true_range"), prior, n))
        return out.drop("_pc")

    out = S.over_blocks(d, keys, back, ahead, build, block_rows, keep_block=keep_block)
    return out if sequenced else out.drop(S.RN)


def trailing_zscore(close: Column, w: Window, n: int) -> dict[str, Column]:
    """The scoring features ``z`` and ``atr`` of a price over its last ``n`` rows."""
    frame = w.rowsBetween(-(n - 1), 0)
    spread = S.full(F.stddev_samp, close, frame, n)
    return {"z": F.when(spread != 0, (close - S.full(F.avg, close, frame, n)) / spread), "atr": spread}


def training_features(bars: DataFrame, keys: Sequence[str], n: int = 20, h: int = 10,
                      feature_set: str = "prior", with_known: bool = False) -> DataFrame:
    """``z_score, atr, hour, day_of_week, target`` per bar, before any filtering.

    ``feature_set="prior"`` uses the training definitions; ``"trailing"`` the scoring ones,
    so that model inputs match between training and scoring.
    """
    extra = {"label_known"} if with_known else set()
    if feature_set == "prior":
        d = add_features(bars, keys, {"zscore_prior", "average_true_range", "hour", "day_of_week", "target"} | extra,
                         n, h)
        d = d.withColumnRenamed("zscore_prior", "z_score").withColumnRenamed("average_true_range", "atr")
    elif feature_set == "trailing":
        d = add_features(bars, keys, {"zscore_trailing", "rolling_volatility", "hour", "day_of_week", "target"} | extra,
                         n, h)
        d = d.withColumnRenamed("zscore_trailing", "z_score").withColumnRenamed("rolling_volatility", "atr")
    else:
        raise ValueError(f"unknown feature set {feature_set!r}")
    return d if with_known else d.drop("label_known")


def training_set(bars: DataFrame, keys: Sequence[str], cutoff, n: int = 20, h: int = 10,
                 feature_set: str = "prior") -> DataFrame:
    """Training rows: complete features and ``ts`` strictly before ``cutoff``; labels are made first."""
    keys = list(keys)
    d = training_features(bars, keys, n, h, feature_set)
    return (d.where(F.col("z_score").isNotNull() & F.col("atr").isNotNull() & (F.col("ts") < F.lit(cutoff)))
            .select(*keys, "ts", "z_score", "atr", "hour", "day_of_week", "target"))


def horizon_outcome(bars: DataFrame, keys: Sequence[str], h: int = 10) -> DataFrame:
    """'down', 'up', 'flat' or 'unknown' for the close ``h`` rows later against the current close."""
    keys = list(keys)
    d = S.sequence(bars, keys)

    def build(df: DataFrame, w: Window) -> DataFrame:
        later, now = F.lead("close", h).over(w), F.col("close")
        return df.withColumn("outcome", F.when(later.isNull(), "unknown").when(later < now, "down")
                             .when(later > now, "up").otherwise("flat"))

    return S.over_blocks(d, keys, 0, h, build).drop(S.RN)
