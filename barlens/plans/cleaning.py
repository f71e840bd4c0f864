"""Cleaning jobs over the landing tables: clean bars, quarantine, current versions, filled versions.

Each job takes a session and the folder holding the tables.  The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their own names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens.operators import clean as C
from barlens.operators import versions as V
from barlens.session import cut_lineage, fresh_dir
from barlens.sources import tables as T
from barlens.sources.sinks import write_parquet

# Kept bar versions (latest per key, catalogue symbols, NaN as NULL) that pass every rule.
# {pick} is DESC for the latest version and ASC for the earliest.
_KEPT_VERSIONS_TEMPLATE = """
SELECT feed_id, symbol, ts, open, high, low, close, volume FROM (
  SELECT k.*, row_number() OVER (PARTITION BY feed_id, symbol, ts
           ORDER BY loaded_at {pick}, file_id {pick}, open {pick} NULLS {nulls}, high {pick} NULLS {nulls},
                    low {pick} NULLS {nulls}, close {pick} NULLS {nulls}, volume {pick} NULLS {nulls}) AS rk
  FROM (
    SELECT r.feed_id, upper(trim(r.symbol)) AS symbol, r.ts,
           CASE WHEN isnan(r.open) THEN NULL ELSE r.open END AS open,
           CASE WHEN isnan(r.high) THEN NULL ELSE r.high END AS high,
           CASE WHEN isnan(r.low) THEN NULL ELSE r.low END AS low,
           CASE WHEN isnan(r.close) THEN NULL ELSE r.close END AS close,
           CASE WHEN isnan(r.volume) THEN NULL ELSE r.volume END AS volume,
           r.file_id, r.loaded_at, i.listed_at
    FROM raw_bars r JOIN instruments i ON upper(trim(r.symbol)) = i.symbol
  ) k
) v
WHERE rk = 1 AND ts IS NOT NULL AND date_trunc('minute', ts) = ts
  AND ts >= listed_at AND ts <= loaded_at
  AND NOT coalesce(open <= 0, false) AND NOT coalesce(high <= 0, false)
  AND NOT coalesce(low <= 0, false) AND NOT coalesce(close <= 0, false)
  AND NOT coalesce(volume < 0, false)
  AND NOT coalesce(high < open, false) AND NOT coalesce(high < close, false)
  AND NOT coalesce(high < low, false) AND NOT coalesce(low > open, false)
  AND NOT coalesce(low > close, false)
"""

KEPT_VERSIONS_SQL = _KEPT_VERSIONS_TEMPLATE.format(pick="DESC", nulls="LAST")
EARLIEST_KEPT_VERSIONS_SQL = _KEPT_VERSIONS_TEMPLATE.format(pick="ASC", nulls="FIRST")

_FILLED_TEMPLATE = """
SELECT feed_id, symbol, ts,
       last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM ({kept}) kept
WINDOW w AS (PARTITION BY feed_id, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# forward_fill_bars: kept versions with each NULL cell filled from the series' last known value.
FORWARD_FILL_BARS_SQL = _FILLED_TEMPLATE.format(kept=KEPT_VERSIONS_SQL)

_CLEAN_TEMPLATE = """
SELECT feed_id, symbol, ts, open, high, low, close, volume,
       ln(close::DOUBLE / prev_close::DOUBLE) AS log_return
FROM (SELECT *, lag(close) OVER (PARTITION BY feed_id, symbol ORDER BY ts) AS prev_close FROM ({filled}) f) x
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND close > 0 AND prev_close > 0
"""

# clean_bars: one clean bar per series and minute with its log return.
CLEAN_BARS_SQL = _CLEAN_TEMPLATE.format(filled=FORWARD_FILL_BARS_SQL)
# clean bars built from the earliest delivered version of each key instead of the latest.
FIRST_VERSION_CLEAN_BARS_SQL = _CLEAN_TEMPLATE.format(filled=_FILLED_TEMPLATE.format(kept=EARLIEST_KEPT_VERSIONS_SQL))

# quarantine_bad_bars: each rejected raw line with its first broken rule.
QUARANTINE_BAD_BARS_SQL = """
WITH d AS (
  SELECT r.*, upper(trim(r.symbol)) AS sym, i.listed_at,
         CASE WHEN isnan(r.open) THEN NULL ELSE r.open END AS o,
         CASE WHEN isnan(r.high) THEN NULL ELSE r.high END AS h,
         CASE WHEN isnan(r.low) THEN NULL ELSE r.low END AS l,
         CASE WHEN isnan(r.close) THEN NULL ELSE r.close END AS c,
         CASE WHEN isnan(r.volume) THEN NULL ELSE r.volume END AS v
  FROM raw_bars r LEFT JOIN instruments i ON upper(trim(r.symbol)) = i.symbol
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, sym, ts
             ORDER BY loaded_at DESC, file_id DESC, o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST,
                      c DESC NULLS LAST, v DESC NULLS LAST, (symbol = sym) DESC, symbol) AS rk
  FROM d
), flagged AS (
  SELECT *, CASE
    WHEN listed_at IS NULL THEN 'unknown_symbol'
    WHEN rk > 1 THEN 'superseded'
    WHEN ts IS NULL THEN 'null_ts'
    WHEN date_trunc('minute', ts) <> ts THEN 'off_minute'
    WHEN ts < listed_at OR ts > loaded_at THEN 'out_of_range'
    WHEN coalesce(o <= 0, false) OR coalesce(h <= 0, false) OR coalesce(l <= 0, false)
      OR coalesce(c <= 0, false) OR coalesce(v < 0, false) OR coalesce(h < o, false)
      OR coalesce(h < c, false) OR coalesce(h < l, false) OR coalesce(l > o, false)
      OR coalesce(l > c, false) THEN 'bad_value'
  END AS reason
  FROM ranked
)
SELECT feed_id, symbol, ts, open, high, low, close, volume, file_id, loaded_at, reason
FROM flagged WHERE reason IS NOT NULL
"""

# latest_bar_versions: current version per key, values as stored, with version and file counts.
LATEST_BAR_VERSIONS_SQL = """
SELECT feed_id, symbol, ts, open, high, low, close, volume, file_id, loaded_at, versions, files FROM (
  SELECT feed_id, upper(trim(symbol)) AS symbol, ts, open, high, low, close, volume, file_id, loaded_at,
         count(*) OVER k AS versions,
         row_number() OVER (PARTITION BY feed_id, upper(trim(symbol)), ts
                            ORDER BY loaded_at DESC, file_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                                     low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rk
  FROM raw_bars WHERE ts IS NOT NULL
  WINDOW k AS (PARTITION BY feed_id, upper(trim(symbol)), ts)
) x JOIN (
  SELECT feed_id AS f2, upper(trim(symbol)) AS s2, ts AS t2, count(DISTINCT file_id) AS files
  FROM raw_bars WHERE ts IS NOT NULL GROUP BY 1, 2, 3
) y ON x.feed_id = y.f2 AND x.symbol = y.s2 AND x.ts = y.t2
WHERE rk = 1
"""

# bar_version_history: deliveries that change a bar, each current until the next one.
BAR_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT feed_id, upper(trim(symbol)) AS symbol, ts, loaded_at, file_id,
         CASE WHEN NOT isnan(open) THEN open + 0 END AS open, CASE WHEN NOT isnan(high) THEN high + 0 END AS high,
         CASE WHEN NOT isnan(low) THEN low + 0 END AS low, CASE WHEN NOT isnan(close) THEN close + 0 END AS close,
         CASE WHEN NOT isnan(volume) THEN volume + 0 END AS volume
  FROM raw_bars WHERE ts IS NOT NULL
), d AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY feed_id, symbol, ts, loaded_at, file_id
    ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
), c AS (
  SELECT *, row_number() OVER k AS n, lag(open) OVER k AS o, lag(high) OVER k AS h, lag(low) OVER k AS l, lag(close) OVER k AS c, lag(volume) OVER k AS w
  FROM d WINDOW k AS (PARTITION BY feed_id, symbol, ts ORDER BY loaded_at, file_id)
)
SELECT feed_id, symbol, ts, row_number() OVER k AS version, loaded_at AS known_from, lead(loaded_at) OVER k AS known_to,
       file_id, open, high, low, close, volume
FROM c WHERE n = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h OR low IS DISTINCT FROM l
  OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM w
WINDOW k AS (PARTITION BY feed_id, symbol, ts ORDER BY loaded_at, file_id)
"""


def clean_bar_frame(spark: SparkSession, data_dir: str, latest: bool = True, keep_chunk: bool = False,
                    materialize: bool = False) -> DataFrame:
    """Clean bars straight from the landing tables (the input of most other jobs).

    Lazy by default; ``materialize`` writes them to the reliable checkpoint folder first,
    for jobs that branch several times over the same bars.
    """
    df = C.clean_bars(T.raw_bars(spark, data_dir), T.instruments(spark, data_dir), latest=latest,
                      keep_chunk=keep_chunk)
    return cut_lineage(df) if materialize else df


def write_clean_tables(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, str]:
    """The preprocessing job: write clean bars and the quarantine beside them, replacing earlier output."""
    raw, inst = T.raw_bars(spark, data_dir), T.instruments(spark, data_dir)
    paths = {"clean": f"{out_root}/clean_bars", "quarantine": f"{out_root}/quarantine"}
    write_parquet(C.clean_bars(raw, inst), paths["clean"], partition_by=["symbol"])
    write_parquet(C.quarantine(raw, inst), paths["quarantine"])
    return paths


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job into a fresh folder and return the clean table as written."""
    paths = write_clean_tables(spark, data_dir, fresh_dir(spark, "clean_bars"))
    return spark.read.parquet(paths["clean"]).select(*C.CLEAN_COLUMNS)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.quarantine(T.raw_bars(spark, data_dir), T.instruments(spark, data_dir))


def latest_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing area into a new keyed bar table and return the table as stored."""
    path = fresh_dir(spark, "current_bars")
    V.upsert_bars(spark, T.raw_bars(spark, data_dir), 0, path)
    return V.current_bars(spark, path)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every delivered bar and when it was current."""
    return V.version_history(T.raw_bars(spark, data_dir))


def forward_fill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = C.kept_versions(T.raw_bars(spark, data_dir), T.instruments(spark, data_dir))
    return C.forward_filled(kept).select("feed_id", "symbol", "ts", *C.BAR_COLS)
