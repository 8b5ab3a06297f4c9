"""Quote jobs: USD prices, daily moves, typed loads, checks and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quotes as q
from marketlens.operators.ranking import top_n_per_group
from marketlens.operators.risk import risk_report
from marketlens.sources import read_table
from marketlens.sources.files import read_quote_folder
from marketlens.sources.sinks import ensure_database, rebuild_table, write_per_symbol


def export_lines(spark: SparkSession, tables_dir: str, equities: bool = True) -> DataFrame:
    """All export lines: market-wide series and, unless ``equities`` is false, equities."""
    market = read_table(spark, tables_dir, "market_exports")
    return q.quote_lines(read_table(spark, tables_dir, "quote_exports"), market) if equities else q.quote_lines(market)


def usd_price_export(spark: SparkSession, tables_dir: str, equities: bool = True) -> DataFrame:
    """One USD close per symbol and trading day (company_name, base_date, stock_price)."""
    return q.usd_prices(export_lines(spark, tables_dir, equities), read_table(spark, tables_dir, "usd_rates"))


def daily_move_export(spark: SparkSession, tables_dir: str, equities: bool = True) -> DataFrame:
    """USD close with the export's own daily change and its direction (-1, 0, 1)."""
    return q.daily_moves(export_lines(spark, tables_dir, equities), read_table(spark, tables_dir, "usd_rates"))


def write_usd_prices(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the USD prices as one CSV folder per symbol, replacing only those symbols."""
    write_per_symbol(usd_price_export(spark, tables_dir), out_dir, key="company_name")


def write_daily_moves(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the daily moves as one CSV folder per symbol for analysis."""
    write_per_symbol(daily_move_export(spark, tables_dir), out_dir, key="company_name")


def daily_top_movers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the largest absolute exported change on each trading day."""
    moves = daily_move_export(spark, tables_dir).filter(F.col("fluctuation_value").isNotNull())
    order = [F.abs("fluctuation_value").desc(), F.col("company_name").asc()]
    top = top_n_per_group(moves, ["base_date"], order, n, name="mover_rank")
    return top.select("base_date", F.col("mover_rank").cast("int").alias("mover_rank"), "company_name", "fluctuation_value", "stock_price")


def move_direction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: trading days, up/down/flat days and first and last date."""
    moves = daily_move_export(spark, tables_dir)
    chk = F.col("fluctuation_check")
    return moves.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.count_if(chk == 1).alias("up_days"),
        F.count_if(chk == -1).alias("down_days"),
        F.count_if(chk == 0).alias("flat_days"),
        F.min("base_date").alias("first_date"),
        F.max("base_date").alias("last_date"),
    )


def daily_move_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of exported changes per trading day.

    ``percentile_approx`` keeps a mergeable quantile summary per day (partial
    aggregation), returns values that occur in the data, and its rank error is
    at most n / accuracy.
    """
    moves = daily_move_export(spark, tables_dir).filter(F.col("fluctuation_value").isNotNull())
    pct = F.percentile_approx("fluctuation_value", [0.05, 0.5, 0.95], accuracy)
    return moves.groupBy("base_date").agg(F.count(F.lit(1)).alias("n_values"), pct.alias("_p")).select(
        "base_date",
        "n_values",
        F.col("_p")[0].alias("p05"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p95"),
    )


def typed_quote_load(spark: SparkSession, tables_dir: str, equities: bool = True) -> DataFrame:
    """Typed quote table with decimal(10,3) prices and per-symbol ids."""
    return q.typed_quotes(export_lines(spark, tables_dir, equities))


def rebuild_typed_quotes(spark: SparkSession, tables_dir: str, database: str = "raw_data") -> DataFrame:
    """Create the raw schema if missing, then drop and recreate the typed quote table."""
    ensure_database(spark, database)
    return rebuild_table(typed_quote_load(spark, tables_dir), f"{database}.typed_quotes")


def quote_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that break the typed contract, one row per line and rule."""
    return q.contract_violations(export_lines(spark, tables_dir))


def quote_history_upsert(spark: SparkSession, tables_dir: str, equities: bool = True) -> DataFrame:
    """The per-symbol daily price history after merging every export line."""
    lines = export_lines(spark, tables_dir, equities)
    rows = q.history_rows(lines)
    empty = rows.limit(0)
    merged = q.merge_price_history(empty, rows)
    return merged.select(
        "symbol",
        "base_dt",
        "closing_price",
        "open_price",
        "high_price",
        "low_price",
        "volume",
        "fluctuation_value",
        "file_name",
    )


def index_moves(spark: SparkSession, tables_dir: str, symbol: str = "usxc") -> DataFrame:
    """The trading days of a market-wide index (base_date) and its exported change on each."""
    history = quote_history_upsert(spark, tables_dir, equities=False).filter(F.col("symbol") == symbol)
    return history.filter(F.col("fluctuation_value").isNotNull()).select(F.col("base_dt").alias("base_date"), "fluctuation_value")


def monthly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bars of open, high, low, close and traded volume per symbol."""
    return q.monthly_bars(quote_history_upsert(spark, tables_dir))


def exported_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose exported daily change disagrees with the closes: missing days and mistyped prices."""
    return q.change_disagreements(quote_history_upsert(spark, tables_dir))


def symbol_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volatility, beta against the composite index and deepest fall from an earlier high."""
    return risk_report(daily_move_export(spark, tables_dir), benchmark="usxc")


def load_quote_folder(folder: str, usd_rates: DataFrame, out_dir: str | None = None) -> DataFrame:
    """USD closes and daily moves straight from a folder of downloaded quote files.

    With ``out_dir``, they are also written as one CSV folder per symbol, and those of
    the symbols in ``folder`` replaced.
    """
    moves = q.file_moves(read_quote_folder(usd_rates.sparkSession, folder), usd_rates)
    if out_dir is not None:
        write_per_symbol(moves, out_dir, key="company_name")
    return moves


def quote_intraday_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-to-close percent change per symbol and day, as text."""
    return q.intraday_change(export_lines(spark, tables_dir))


def symbol_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: line count, bad lines, distinct and repeated dates, range, layout."""
    return q.coverage_report(export_lines(spark, tables_dir))


def usd_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: rate rows, currencies and whether the rows disagree."""
    return q.rate_conflicts(read_table(spark, tables_dir, "usd_rates"))


# Market-wide index series lined up in USD, with their output column names.
GLOBAL_INDEX_SERIES = ("krxc", "krxq", "jpxc", "cnxs", "usxc", "usxb", "usxi")


def global_index_usd_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-wide index series in USD by date across markets; gaps stay NULL."""
    prices = usd_price_export(spark, tables_dir, equities=False).filter(F.col("company_name").isin(list(GLOBAL_INDEX_SERIES)))
    cols = [F.max(F.when(F.col("company_name") == s, F.col("stock_price"))).alias(f"{s}_usd") for s in GLOBAL_INDEX_SERIES]
    return prices.groupBy("base_date").agg(*cols)


# ----------------------------------------------------------------- oracle SQL

EXPORT_LINES_CTE = """
lines AS (SELECT * FROM quote_exports UNION ALL SELECT * FROM market_exports),
parsed AS (
  SELECT *,
    lower(regexp_replace(file_name, '\\.csv$', '')) AS symbol,
    try_strptime(replace(date_text, ' ', ''), '%Y-%m-%d')::DATE AS base_date,
    TRY_CAST(replace(close_text, ',', '') AS DOUBLE) AS close
  FROM lines
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, base_date ORDER BY line_no, close, change_text) AS rn
    FROM parsed WHERE base_date IS NOT NULL AND close IS NOT NULL
  ) WHERE rn = 1
),
rates AS (SELECT lower(symbol) AS symbol, min(usd_per_unit) AS usd_per_unit FROM usd_rates GROUP BY 1),
usd AS (
  SELECT b.symbol AS company_name, b.base_date,
    CASE WHEN r.usd_per_unit IS NOT NULL THEN printf('%.2f', b.close * r.usd_per_unit)::DOUBLE ELSE b.close END AS stock_price,
    b.change_text
  FROM best b LEFT JOIN rates r ON b.symbol = r.symbol
),
moves AS (
  SELECT company_name, base_date, stock_price,
    TRY_CAST(replace(replace(change_text, '%', ''), ',', '') AS DOUBLE) AS fluctuation_value
  FROM usd
)
"""

# USD close per symbol and trading day.
USD_PRICE_EXPORT_SQL = "WITH " + EXPORT_LINES_CTE + "SELECT company_name, base_date, stock_price FROM usd"

# Daily moves with direction.
DAILY_MOVE_EXPORT_SQL = (
    "WITH " + EXPORT_LINES_CTE + "SELECT company_name, base_date, stock_price, fluctuation_value, "
    "CAST(sign(fluctuation_value) AS INTEGER) AS fluctuation_check FROM moves"
)

# Ten largest absolute moves per day.
DAILY_TOP_MOVERS_SQL = (
    "WITH " + EXPORT_LINES_CTE + """
SELECT base_date, mover_rank, company_name, fluctuation_value, stock_price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY base_date ORDER BY abs(fluctuation_value) DESC, company_name) AS INTEGER) AS mover_rank
  FROM moves WHERE fluctuation_value IS NOT NULL
) WHERE mover_rank <= 10"""
)

# Up, down and flat days per symbol.
MOVE_DIRECTION_SUMMARY_SQL = (
    "WITH " + EXPORT_LINES_CTE + """
SELECT company_name, count(*) AS trading_days,
  count(*) FILTER (WHERE sign(fluctuation_value) = 1) AS up_days,
  count(*) FILTER (WHERE sign(fluctuation_value) = -1) AS down_days,
  count(*) FILTER (WHERE sign(fluctuation_value) = 0) AS flat_days,
  min(base_date) AS first_date, max(base_date) AS last_date
FROM moves GROUP BY company_name"""
)

TYPED_LINES_CTE = """
lines AS (SELECT * FROM quote_exports UNION ALL SELECT * FROM market_exports),
typed AS (
  SELECT *,
    lower(regexp_replace(file_name, '\\.csv$', '')) AS symbol,
    try_strptime(replace(date_text, ' ', ''), '%Y-%m-%d')::DATE AS base_dt,
    TRY_CAST(replace(close_text, ',', '') AS DECIMAL(10,3)) AS close_dec,
    TRY_CAST(replace(open_text, ',', '') AS DECIMAL(10,3)) AS open_dec,
    TRY_CAST(replace(high_text, ',', '') AS DECIMAL(10,3)) AS high_dec,
    TRY_CAST(replace(low_text, ',', '') AS DECIMAL(10,3)) AS low_dec
  FROM lines
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN base_dt IS NULL THEN 'bad_date' END,
      CASE WHEN close_dec IS NULL OR open_dec IS NULL OR high_dec IS NULL OR low_dec IS NULL THEN 'bad_price' END,
      CASE WHEN coalesce(length(volume_text), 0) > 10 OR coalesce(length(change_text), 0) > 10 THEN 'long_text' END,
      CASE WHEN change_text IS NULL THEN 'missing_change' END], lambda x: x IS NOT NULL) AS violations
  FROM typed
)
"""

# Lines breaking the typed contract, one row per rule.
QUOTE_CONTRACT_VIOLATIONS_SQL = (
    "WITH " + TYPED_LINES_CTE + """
SELECT DISTINCT file_name, line_no, unnest(violations) AS reason, date_text FROM checked"""
)

# Typed quote table with per-symbol ids.
TYPED_QUOTE_LOAD_SQL = (
    "WITH " + TYPED_LINES_CTE + """,
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, base_dt ORDER BY line_no, close_dec, open_dec, high_dec, low_dec, volume_text, change_text) AS rn
    FROM checked WHERE len(violations) = 0
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (PARTITION BY symbol ORDER BY base_dt) AS BIGINT) AS id, symbol, base_dt,
  close_dec AS closing_price, open_dec AS open_price, high_dec AS high_price, low_dec AS low_price,
  volume_text AS volume, change_text AS change_percent
FROM best"""
)

# Intraday open-to-close change text.
QUOTE_INTRADAY_CHANGE_SQL = """
WITH lines AS (SELECT * FROM quote_exports UNION ALL SELECT * FROM market_exports),
p AS (
  SELECT lower(regexp_replace(file_name, '\\.csv$', '')) AS symbol,
    try_strptime(replace(date_text, ' ', ''), '%Y-%m-%d')::DATE AS base_dt,
    TRY_CAST(replace(close_text, ',', '') AS DOUBLE) AS close,
    TRY_CAST(replace(open_text, ',', '') AS DOUBLE) AS open, line_no
  FROM lines
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, base_dt ORDER BY line_no, close, open) AS rn
    FROM p WHERE base_dt IS NOT NULL AND close IS NOT NULL AND open IS NOT NULL
  ) WHERE rn = 1
)
SELECT symbol, base_dt, open AS open_price, close AS close_price,
  CASE WHEN open <> 0 THEN printf('%.2f', (close - open) / open * 100) || '%' END AS change_percent
FROM best"""

# Per-file coverage.
SYMBOL_COVERAGE_REPORT_SQL = """
WITH lines AS (SELECT * FROM quote_exports UNION ALL SELECT * FROM market_exports),
p AS (
  SELECT file_name, volume_text,
    try_strptime(replace(date_text, ' ', ''), '%Y-%m-%d')::DATE AS d,
    TRY_CAST(replace(close_text, ',', '') AS DOUBLE) AS c
  FROM lines
),
g AS (SELECT file_name, CASE WHEN d IS NOT NULL AND c IS NOT NULL THEN d END AS gd, volume_text FROM p),
per_day AS (SELECT file_name, gd, count(*) AS n FROM g WHERE gd IS NOT NULL GROUP BY 1, 2),
per_file AS (
  SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE gd IS NULL) AS bad_lines,
    bool_and(volume_text IS NULL) AS six_field
  FROM g GROUP BY 1
)
SELECT f.file_name, f.line_count, f.bad_lines,
  coalesce((SELECT count(*) FROM per_day d WHERE d.file_name = f.file_name), 0) AS distinct_dates,
  coalesce((SELECT count(*) FROM per_day d WHERE d.file_name = f.file_name AND d.n > 1), 0) AS repeated_dates,
  (SELECT min(gd) FROM per_day d WHERE d.file_name = f.file_name) AS first_date,
  (SELECT max(gd) FROM per_day d WHERE d.file_name = f.file_name) AS last_date,
  f.six_field
FROM per_file f"""

# Rate table conflicts.
USD_RATE_CONFLICTS_SQL = """
SELECT lower(symbol) AS symbol, count(*) AS row_count, list_sort(list_distinct(list(currency))) AS currencies,
  count(DISTINCT (currency, usd_per_unit)) > 1 AS conflict
FROM usd_rates GROUP BY 1"""

# Price history after merging every line.
QUOTE_HISTORY_UPSERT_SQL = """
WITH lines AS (SELECT * FROM quote_exports UNION ALL SELECT * FROM market_exports),
p AS (
  SELECT lower(regexp_replace(file_name, '\\.csv$', '')) AS symbol,
    try_strptime(replace(date_text, ' ', ''), '%Y-%m-%d')::DATE AS base_dt,
    TRY_CAST(replace(close_text, ',', '') AS DOUBLE) AS closing_price,
    TRY_CAST(replace(open_text, ',', '') AS DOUBLE) AS open_price,
    TRY_CAST(replace(high_text, ',', '') AS DOUBLE) AS high_price,
    TRY_CAST(replace(low_text, ',', '') AS DOUBLE) AS low_price,
    volume_text AS volume,
    TRY_CAST(replace(change_text, '%', '') AS DOUBLE) AS fluctuation_value,
    file_name, line_no
  FROM lines
)
SELECT symbol, base_dt, closing_price, open_price, high_price, low_price, volume, fluctuation_value, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, base_dt ORDER BY line_no, closing_price, open_price, high_price, low_price, volume, fluctuation_value, file_name) AS rn
  FROM p WHERE base_dt IS NOT NULL AND closing_price IS NOT NULL
) WHERE rn = 1"""

# Index series in USD, one column per series.
GLOBAL_INDEX_USD_PANEL_SQL = (
    "WITH " + EXPORT_LINES_CTE + """
SELECT base_date,
  max(stock_price) FILTER (WHERE company_name = 'krxc') AS krxc_usd,
  max(stock_price) FILTER (WHERE company_name = 'krxq') AS krxq_usd,
  max(stock_price) FILTER (WHERE company_name = 'jpxc') AS jpxc_usd,
  max(stock_price) FILTER (WHERE company_name = 'cnxs') AS cnxs_usd,
  max(stock_price) FILTER (WHERE company_name = 'usxc') AS usxc_usd,
  max(stock_price) FILTER (WHERE company_name = 'usxb') AS usxb_usd,
  max(stock_price) FILTER (WHERE company_name = 'usxi') AS usxi_usd
FROM usd WHERE company_name IN ('krxc', 'krxq', 'jpxc', 'cnxs', 'usxc', 'usxb', 'usxi')
GROUP BY base_date"""
)

HISTORY_CTE = "hist AS (" + QUOTE_HISTORY_UPSERT_SQL + ")"

# Monthly bars.
MONTHLY_PRICE_BARS_SQL = (
    "WITH " + HISTORY_CTE + """,
v AS (
  SELECT *, replace(volume, ',', '') AS t, regexp_full_match(replace(volume, ',', ''), '([0-9]+\\.?[0-9]*|\\.[0-9]+)[KMB]?') AS ok FROM hist
)
SELECT symbol, CAST(date_trunc('month', base_dt) AS DATE) AS month_start, count(*) AS trading_days,
  arg_min(open_price, base_dt) FILTER (WHERE open_price IS NOT NULL) AS open_price, max(high_price) AS high_price,
  min(low_price) AS low_price, arg_max(closing_price, base_dt) AS close_price,
  sum(CASE WHEN ok THEN CAST(regexp_replace(t, '[KMB]$', '') AS DOUBLE)
    * CASE right(t, 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END END) AS volume
FROM v GROUP BY 1, 2"""
)

# Exported changes that disagree with the closes.
EXPORTED_CHANGE_AUDIT_SQL = (
    "WITH " + HISTORY_CTE + """,
p AS (
  SELECT *, lag(base_dt) OVER w AS previous_dt, lag(closing_price) OVER w AS pc FROM hist WINDOW w AS (PARTITION BY symbol ORDER BY base_dt)
),
c AS (SELECT *, CASE WHEN pc <> 0 THEN (closing_price - pc) / pc * 100 END AS computed_change FROM p)
SELECT symbol, base_dt, previous_dt, fluctuation_value, computed_change FROM c WHERE abs(fluctuation_value - computed_change) > 0.01"""
)

# Volatility, beta and deepest fall.
SYMBOL_RISK_REPORT_SQL = (
    "WITH " + EXPORT_LINES_CTE + """,
m AS (
  SELECT m.*, i.fluctuation_value AS ix, max(m.stock_price) OVER (PARTITION BY m.company_name ORDER BY m.base_date) AS high
  FROM moves m LEFT JOIN moves i ON i.company_name = 'usxc' AND i.base_date = m.base_date
)
SELECT company_name, count(fluctuation_value) AS move_days, stddev_samp(fluctuation_value) AS volatility,
  regr_count(fluctuation_value, ix) AS paired_days,
  CASE WHEN regr_count(fluctuation_value, ix) >= 2 AND regr_sxx(fluctuation_value, ix) > 0 THEN regr_slope(fluctuation_value, ix) END AS beta,
  max(CASE WHEN high > 0 THEN 100 * (1 - stock_price / high) END) AS max_drawdown
FROM m GROUP BY company_name"""
)
