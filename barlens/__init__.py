"""barlens: Spark-native analytics for one-minute market price bars.

The library cleans delivered bar lines, resamples them to wider timeframes, derives
rolling features and forward labels, fits boosted-tree classifiers with MLlib, and turns
mean-reversion signals into trade, equity-curve and risk tables for many series at once.

Every operator is a lazy ``DataFrame -> DataFrame`` function.  Per-series ordered work
never places a whole series in one task: rows are numbered from per-day counts, windows
with bounded frames run per (series, row block) with copied overlap rows, and running
values carry across days through small per-day summaries (see ``barlens.series``).
"""

__version__ = "0.1.0"
