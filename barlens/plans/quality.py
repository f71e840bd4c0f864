"""Landing-area quality reports and bar profiles over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.operators import clean as C
from barlens.operators import quality as Q
from barlens.plans.cleaning import CLEAN_BARS_SQL, QUARANTINE_BAD_BARS_SQL, clean_bar_frame
from barlens.sources import tables as T

# reconcile_bar_files: announced against landed lines per file, with the orphan line count.
RECONCILE_BAR_FILES_SQL = """
WITH c AS (SELECT file_id, count(*) AS lines FROM raw_bars GROUP BY 1),
o AS (SELECT CAST(coalesce(sum(lines), 0) AS BIGINT) AS orphan_rows FROM c WHERE file_id NOT IN (SELECT file_id FROM bar_files))
SELECT f.file_id, f.feed_id, f.kind, f.declared_rows, CAST(coalesce(c.lines, 0) AS BIGINT) AS landed_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'unannounced' WHEN f.declared_rows = coalesce(c.lines, 0) THEN 'match'
            WHEN coalesce(c.lines, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status, o.orphan_rows
FROM bar_files f LEFT JOIN c USING (file_id) CROSS JOIN o
"""

# late_file_report (grace 24 h): files landing more than a day after their trading day ended.
LATE_FILE_REPORT_SQL = """
SELECT f.file_id, f.feed_id, f.symbol, f.kind, f.trading_day, f.received_at,
       epoch_us(f.received_at - (f.trading_day + INTERVAL 1 DAY)) / 3.6e9 AS delay_hours,
       CAST(coalesce(c.lines, 0) AS BIGINT) AS lines
FROM bar_files f LEFT JOIN (SELECT file_id, count(*) AS lines FROM raw_bars GROUP BY 1) c USING (file_id)
WHERE epoch_us(f.received_at - (f.trading_day + INTERVAL 1 DAY)) / 3.6e9 > 24
"""

# duplicate_version_report: keys with at least two distinct value tuples, first and final close.
DUPLICATE_VERSION_REPORT_SQL = """
WITH d AS (
  SELECT feed_id, upper(trim(symbol)) AS symbol, ts, file_id, loaded_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM raw_bars WHERE ts IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, symbol, ts ORDER BY loaded_at, file_id, open NULLS FIRST,
              high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) AS up,
            row_number() OVER (PARTITION BY feed_id, symbol, ts ORDER BY loaded_at DESC, file_id DESC,
              open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
              volume DESC NULLS LAST) AS down
  FROM d)
SELECT feed_id, symbol, ts, count(DISTINCT (open, high, low, close, volume)) AS versions,
       max(close) FILTER (WHERE up = 1) AS first_close, max(close) FILTER (WHERE down = 1) AS final_close,
       CAST(max(close) FILTER (WHERE down = 1) AS DOUBLE) - CAST(max(close) FILTER (WHERE up = 1) AS DOUBLE)
         AS close_change
FROM r GROUP BY 1, 2, 3 HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
"""

# unknown_symbol_rows: raw spellings that are not exactly a catalogue symbol.
UNKNOWN_SYMBOL_ROWS_SQL = """
SELECT symbol AS raw_symbol, upper(trim(symbol)) AS canonical,
       upper(trim(symbol)) IN (SELECT symbol FROM instruments) AS known,
       count(*) AS rows, count(DISTINCT feed_id) AS feeds, min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_bars WHERE symbol NOT IN (SELECT symbol FROM instruments) GROUP BY symbol
"""

# feed_quality_daily: per feed and trading day, file kinds, late files, lines and their fate.
FEED_QUALITY_DAILY_SQL = f"""
WITH q AS ({QUARANTINE_BAD_BARS_SQL}),
qf AS (SELECT file_id, count(*) FILTER (WHERE reason <> 'superseded') AS rejected,
              count(*) FILTER (WHERE reason = 'superseded') AS superseded FROM q GROUP BY 1),
lf AS (SELECT file_id, count(*) AS lines,
              sum((open IS NULL OR isnan(open))::INT + (high IS NULL OR isnan(high))::INT
                  + (low IS NULL OR isnan(low))::INT + (close IS NULL OR isnan(close))::INT
                  + (volume IS NULL OR isnan(volume))::INT) AS null_cells
       FROM raw_bars GROUP BY 1)
SELECT f.feed_id, f.trading_day, count(*) AS files,
       count(*) FILTER (WHERE kind = 'correction') AS correction_files,
       count(*) FILTER (WHERE kind = 'redelivery') AS redelivery_files,
       count(*) FILTER (WHERE received_at > f.trading_day + INTERVAL 2 DAY) AS late_files,
       CAST(coalesce(sum(lf.lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(qf.rejected), 0) AS BIGINT) AS rejected,
       CAST(coalesce(sum(qf.superseded), 0) AS BIGINT) AS superseded,
       CAST(coalesce(sum(lf.null_cells), 0) AS BIGINT) AS null_cells
FROM bar_files f LEFT JOIN lf USING (file_id) LEFT JOIN qf USING (file_id)
GROUP BY 1, 2
"""

# feed_freshness: last landing, newest clean bar and the lag between them per feed.
FEED_FRESHNESS_SQL = f"""
SELECT fd.feed_id, fd.feed_code, CAST(coalesce(f.files, 0) AS BIGINT) AS files, f.last_received, c.last_bar_ts,
       CAST(coalesce(c.series, 0) AS BIGINT) AS series,
       CAST(trunc(epoch_us(f.last_received - c.last_bar_ts) / 6e7) AS BIGINT) AS lag_minutes
FROM feeds fd
LEFT JOIN (SELECT feed_id, count(*) AS files, max(received_at) AS last_received FROM bar_files GROUP BY 1) f USING (feed_id)
LEFT JOIN (SELECT feed_id, max(ts) AS last_bar_ts, count(DISTINCT symbol) AS series
           FROM ({CLEAN_BARS_SQL}) x GROUP BY 1) c USING (feed_id)
"""

# feed_coverage: bars against weekday minutes of each series' own span.
FEED_COVERAGE_SQL = f"""
WITH s AS (SELECT feed_id, symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bars
           FROM ({CLEAN_BARS_SQL}) c GROUP BY 1, 2),
m AS (SELECT feed_id, symbol, sum(CASE WHEN isodow(d) <= 5 THEN
              (CASE WHEN d = CAST(last_ts AS DATE) THEN hour(last_ts) * 60 + minute(last_ts) ELSE 1439 END)
            - (CASE WHEN d = CAST(first_ts AS DATE) THEN hour(first_ts) * 60 + minute(first_ts) ELSE 0 END) + 1
            ELSE 0 END) AS weekday_minutes
      FROM s, LATERAL (SELECT unnest(generate_series(CAST(first_ts AS DATE), CAST(last_ts AS DATE), INTERVAL 1 DAY))::DATE AS d)
      GROUP BY 1, 2)
SELECT s.feed_id, s.symbol, fd.vendor, s.first_ts, s.last_ts, s.bars, CAST(m.weekday_minutes AS BIGINT) AS weekday_minutes,
       CASE WHEN m.weekday_minutes > 0 THEN s.bars / m.weekday_minutes END AS coverage
FROM s JOIN m USING (feed_id, symbol) LEFT JOIN feeds fd USING (feed_id)
"""

# bar_gap_report (min_gap 5): consecutive bars more than five minutes apart.
BAR_GAP_REPORT_SQL = f"""
SELECT feed_id, symbol, gap_start, ts AS gap_end, CAST(date_diff('minute', gap_start, ts) - 1 AS BIGINT) AS missing_minutes,
       EXISTS (SELECT 1 FROM (SELECT unnest(generate_series(CAST(gap_start AS DATE), CAST(ts AS DATE), INTERVAL 1 DAY)) AS d) z
               WHERE isodow(z.d) >= 6) AS spans_weekend
FROM (SELECT feed_id, symbol, ts, lag(ts) OVER (PARTITION BY feed_id, symbol ORDER BY ts) AS gap_start
      FROM ({CLEAN_BARS_SQL}) c) x
WHERE gap_start IS NOT NULL AND date_diff('minute', gap_start, ts) > 5
"""

# latest_bar_snapshot: the last clean bar of every series and its bar count.
LATEST_BAR_SNAPSHOT_SQL = f"""
SELECT feed_id, symbol, ts, open, high, low, close, volume, log_return, bars FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, symbol ORDER BY ts DESC) AS rk,
         count(*) OVER (PARTITION BY feed_id, symbol) AS bars FROM ({CLEAN_BARS_SQL}) c) x
WHERE rk = 1
"""

# session_volume_profile: mean volume and share per symbol, weekday and hour.
SESSION_VOLUME_PROFILE_SQL = f"""
SELECT symbol, day_of_week, hour, bars, avg_volume,
       CASE WHEN sum(vol) OVER (PARTITION BY symbol) <> 0 THEN vol / sum(vol) OVER (PARTITION BY symbol) END AS share
FROM (SELECT symbol, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
             count(*) AS bars, avg(volume::DOUBLE) AS avg_volume, sum(volume::DOUBLE) AS vol
      FROM ({CLEAN_BARS_SQL}) c GROUP BY 1, 2, 3) x
"""

# hourly_volatility_profile: typical one-minute move per symbol and hour.
HOURLY_VOLATILITY_PROFILE_SQL = f"""
SELECT symbol, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS bars, avg(abs(log_return)) AS mean_abs_return,
       stddev_samp(log_return) AS return_std, avg((high::DOUBLE - low::DOUBLE) / close::DOUBLE) AS mean_range
FROM ({CLEAN_BARS_SQL}) c GROUP BY 1, 2
"""

# cross_feed_consensus (10 ticks): each feed's close against the median over feeds.
CROSS_FEED_CONSENSUS_SQL = f"""
SELECT symbol, ts, feed_id, close, feeds, median_close, (close::DOUBLE - median_close) / i.tick_size AS deviation_ticks,
       abs((close::DOUBLE - median_close) / i.tick_size) > 10 AS outlier
FROM (SELECT symbol, ts, feed_id, close, count(*) OVER w AS feeds, median(close::DOUBLE) OVER w AS median_close
      FROM ({CLEAN_BARS_SQL}) c WINDOW w AS (PARTITION BY symbol, ts)) x
JOIN instruments i USING (symbol)
WHERE feeds >= 2
"""

# return_correlation_matrix (min_common 30): log-return correlation per feed and symbol pair.
RETURN_CORRELATION_MATRIX_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL})
SELECT a.feed_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common,
       CASE WHEN count(*) >= 30 AND var_pop(a.log_return) > 0 AND var_pop(b.log_return) > 0
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM c a JOIN c b ON a.feed_id = b.feed_id AND a.ts = b.ts AND a.symbol < b.symbol
GROUP BY 1, 2, 3
"""


def _raw(spark, data_dir):
    return T.raw_bars(spark, data_dir)


def reconcile_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconcile_files(T.bar_files(spark, data_dir), _raw(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str, grace_hours: float = 24.0) -> DataFrame:
    return Q.late_files(T.bar_files(spark, data_dir), _raw(spark, data_dir), grace_hours)


def duplicate_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_versions(_raw(spark, data_dir)).select(
        "feed_id", "symbol", "ts", "versions", "first_close", "final_close", "close_change")


def unknown_symbol_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_symbols(_raw(spark, data_dir), T.instruments(spark, data_dir))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return Q.feed_quality(T.bar_files(spark, data_dir), raw, C.quarantine(raw, T.instruments(spark, data_dir)))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.freshness(T.feeds(spark, data_dir), T.bar_files(spark, data_dir), clean_bar_frame(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.coverage(clean_bar_frame(spark, data_dir), T.feeds(spark, data_dir))


def bar_gap_report(spark: SparkSession, data_dir: str, min_gap: int = 5) -> DataFrame:
    return Q.gaps(clean_bar_frame(spark, data_dir, keep_chunk=True), min_gap)


def latest_bar_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.latest_snapshot(clean_bar_frame(spark, data_dir))


def session_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.volume_profile(clean_bar_frame(spark, data_dir))


def hourly_volatility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.volatility_profile(clean_bar_frame(spark, data_dir))


def approx_active_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.active_minutes(_raw(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.return_quantiles(clean_bar_frame(spark, data_dir))


def cross_feed_consensus(spark: SparkSession, data_dir: str, tolerance_ticks: float = 10.0) -> DataFrame:
    return Q.consensus(clean_bar_frame(spark, data_dir), T.instruments(spark, data_dir), tolerance_ticks)


def return_correlation_matrix(spark: SparkSession, data_dir: str, min_common: int = 30) -> DataFrame:
    return Q.return_correlations(clean_bar_frame(spark, data_dir), min_common)
