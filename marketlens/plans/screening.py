"""Jobs that bring several sources together: company screening, ratio portfolios,
yield curve inversions and market forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.forecast import fit_and_forecast
from marketlens.operators.fundamentals import RATIOS
from marketlens.operators.joins import latest_date_join
from marketlens.operators.portfolios import group_returns
from marketlens.operators.sentiment import positive_share
from marketlens.operators.spells import inversion_spells
from marketlens.plans.analysis import DAILY_VALUATION_PANEL_SQL, YEARLY_GROWTH_PANEL_SQL, daily_valuation_panel, yearly_growth_panel
from marketlens.plans.forum import COMPANY_MENTION_DAYS_SQL, company_mention_days
from marketlens.plans.fundamentals import (
    ASSET_TURNOVER_TEXTBOOK_SQL,
    FINANCIAL_RATIO_BUILD_SQL,
    LATEST_COMPANY_RATIOS_SQL,
    asset_turnover_textbook,
    financial_ratio_build,
    latest_company_ratios,
)
from marketlens.plans.panels import VIX, YIELD_EQUITY_PANEL_SQL, align_series
from marketlens.plans.quotes import SYMBOL_RISK_REPORT_SQL, USD_PRICE_EXPORT_SQL, index_moves, symbol_risk_report, typed_quote_load, usd_price_export
from marketlens.plans.sentiment import daily_positive_share
from marketlens.plans.volatility import volatility_table_rename
from marketlens.sources.sinks import stage_table

# Ratios known at a quarter's end: asset turnover is taken with the quarter before, not the one after.
SCREEN_RATIOS = (*(r for r in RATIOS if r != "ast_trn_rt"), "ast_trn_prev_rt")


def company_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company with its latest ratios and valuation, its growth, risk and forum mood."""
    key = ["company_name", "base_dt"]
    turnover = asset_turnover_textbook(spark, tables_dir).select(*key, "ast_trn_prev_rt")
    growth = yearly_growth_panel(spark, tables_dir).select(*key, "revenue_growth", "profit_growth", "asset_growth")
    valuation = ["stock_price", "market_value", "price_to_book", "price_to_earnings"]
    newest = F.max_by(F.struct(F.col("base_date").alias("price_dt"), *valuation), "base_date").alias("_v")
    valued = daily_valuation_panel(spark, tables_dir).groupBy("company_name").agg(newest).select("company_name", "_v.*")
    risk = symbol_risk_report(spark, tables_dir).select(F.col("company_name").alias("_name"), "volatility", "beta", "max_drawdown")
    mood = company_mention_days(spark, tables_dir).groupBy("company_name").agg(F.sum("mentions").alias("mentions"), F.sum("positive").alias("positive"))
    companies = latest_company_ratios(spark, tables_dir).drop("ast_trn_rt").withColumn("_name", F.lower("company_name"))
    joined = companies.join(turnover, key, "left").join(growth, key, "left").join(valued, "company_name", "left").join(risk, "_name", "left").join(mood, "company_name", "left")
    return joined.fillna(0, ["mentions"]).select(
        *key, *[r for r in RATIOS if r != "ast_trn_rt"], "ast_trn_prev_rt", "price_dt", *valuation, "revenue_growth", "profit_growth", "asset_growth",
        "volatility", "beta", "max_drawdown", "mentions", positive_share("positive", "mentions").alias("positive_percentage"),
    )


def ratio_portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter, companies in five groups by every ratio, and the groups' mean returns over the quarter."""
    key = ["company_name", "base_dt"]
    ratios = financial_ratio_build(spark, tables_dir).join(asset_turnover_textbook(spark, tables_dir).drop("ast_trn_rt"), key)
    return group_returns(ratios, usd_price_export(spark, tables_dir), SCREEN_RATIOS)


def yield_curve_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells with the 2-year Treasury yield above the 10-year, and the composite index's returns."""
    panel = align_series(typed_quote_load(spark, tables_dir, equities=False))
    return inversion_spells(panel, "ust2y_closing", "ust10y_closing", "usxc_closing")


FORECAST_YEAR = 2024
FORECAST_INPUTS = ("share", "mostly_positive", "volatility", "ust2y", "ust10y", "move_1", "move_2")


def forecast_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day of the composite index, what was known the evening before, and whether it rose."""
    everything = lambda df, date, value, name: df.filter(F.col(value).isNotNull()).select(F.lit("all").alias("_all"), F.col(date).alias("_dt"), F.col(value).cast("double").alias(name))
    moves = index_moves(spark, tables_dir)
    closes = typed_quote_load(spark, tables_dir, equities=False)
    volatility = volatility_table_rename(spark, tables_dir).filter((F.col("series") == VIX) & F.col("closing_price").isNotNull())
    sources = {
        "share": everything(daily_positive_share(spark, tables_dir), "base_dt", "positive_percentage", "share"),
        "volatility": everything(volatility.groupBy("base_dt").agg(F.max("closing_price").alias("close")), "base_dt", "close", "volatility"),
        "ust2y": everything(closes.filter(F.col("symbol") == "ust2y=x"), "base_dt", "closing_price", "ust2y"),
        "ust10y": everything(closes.filter(F.col("symbol") == "ust10y=x"), "base_dt", "closing_price", "ust10y"),
        "move_1": everything(moves, "base_date", "fluctuation_value", "move_1"),
    }
    days = moves.select(F.lit("all").alias("_all"), F.col("base_date").alias("base_dt"), "fluctuation_value", F.date_sub("base_date", 1).alias("_eve"))
    for name, source in sources.items():
        days = latest_date_join(days, source, "_all", "_eve", "_all", "_dt", [name], f"_{name}_dt")
    # The move before the last one is looked up from the day before that.
    days = latest_date_join(days.withColumn("_eve", F.date_sub("_move_1_dt", 1)), sources["move_1"].withColumnRenamed("move_1", "move_2"), "_all", "_eve", "_all", "_dt", ["move_2"], "_move_2_dt")
    mostly = (F.col("share") > 50).cast("double").alias("mostly_positive")
    return days.select("base_dt", "fluctuation_value", (F.col("fluctuation_value") > 0).alias("rose"), mostly, *[c for c in FORECAST_INPUTS if c != "mostly_positive"])


def market_direction_forecast(spark: SparkSession, tables_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """For each trading day of ``year``, whether the composite index rises, learned from the year before."""
    # Fitting reads the few hundred days again and again, so they are stored first.
    days = stage_table(forecast_inputs(spark, tables_dir), "forecast_inputs")
    of_year = lambda y: days.filter(F.year("base_dt") == y)
    rows = fit_and_forecast(of_year(year - 1), of_year(year), FORECAST_INPUTS, "rose", "up_probability")
    return rows.select("base_dt", "fluctuation_value", "up_probability", (F.col("up_probability") >= 0.5).alias("predicted_up"))


def forecast_report(spark: SparkSession, tables_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """One row: the share of right forecasts, and that of always naming the commoner direction of the year before."""
    before = index_moves(spark, tables_dir).filter(F.year("base_date") == year - 1)
    commoner = before.agg((F.count_if(F.col("fluctuation_value") > 0) * 2 >= F.count(F.lit(1))).alias("_up"))
    rose = F.col("fluctuation_value") > 0
    return market_direction_forecast(spark, tables_dir, year).crossJoin(F.broadcast(commoner)).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg((F.col("predicted_up") == rose).cast("double")).alias("right_share"),
        F.avg((F.col("_up") == rose).cast("double")).alias("commoner_direction_share"),
    )


# ----------------------------------------------------------------- oracle SQL

# Each company's newest figures from all sources.
COMPANY_SCREEN_SQL = f"""
WITH l AS ({LATEST_COMPANY_RATIOS_SQL}), t AS ({ASSET_TURNOVER_TEXTBOOK_SQL}), g AS ({YEARLY_GROWTH_PANEL_SQL}),
v AS (SELECT * FROM ({DAILY_VALUATION_PANEL_SQL}) QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY base_date DESC) = 1),
r AS ({SYMBOL_RISK_REPORT_SQL}), m AS ({COMPANY_MENTION_DAYS_SQL}),
s AS (SELECT company_name, sum(mentions)::BIGINT AS mentions, sum(positive)::BIGINT AS positive FROM m GROUP BY 1)
SELECT l.company_name, l.base_dt, debt_rt, crrt_rt, smpl_crrt_rt, cptl_rt, tot_ast_rtnd_ernng_rt, intrs_cvrg_rt, opr_ast_trn_rt, t.ast_trn_prev_rt,
  v.base_date AS price_dt, v.stock_price, v.market_value, v.price_to_book, v.price_to_earnings, g.revenue_growth, g.profit_growth, g.asset_growth,
  r.volatility, r.beta, r.max_drawdown, coalesce(s.mentions, 0) AS mentions,
  (CAST((positive * 20000 + mentions) // (2 * mentions) AS DECIMAL(20,0)) / 100)::DECIMAL(5,2) AS positive_percentage
FROM l LEFT JOIN t ON t.company_name = l.company_name AND t.base_dt = l.base_dt LEFT JOIN g ON g.company_name = l.company_name AND g.base_dt = l.base_dt
LEFT JOIN v ON v.company_name = l.company_name LEFT JOIN r ON r.company_name = lower(l.company_name) LEFT JOIN s ON s.company_name = l.company_name"""

_UNPIVOTED = " UNION ALL ".join(f"SELECT '{r}' AS ratio_name, company_name, q, ret, {r} AS x FROM held WHERE {r} IS NOT NULL" for r in SCREEN_RATIOS)

# Mean returns of companies grouped by each ratio.
RATIO_PORTFOLIO_RETURNS_SQL = f"""
WITH u AS ({USD_PRICE_EXPORT_SQL}), f AS ({FINANCIAL_RATIO_BUILD_SQL}), t AS ({ASSET_TURNOVER_TEXTBOOK_SQL}),
days AS (SELECT CAST(unnest(range(DATE '2000-01-01', DATE '2040-01-01', INTERVAL 3 MONTH)) AS DATE) AS q),
known AS (
  SELECT f.*, t.ast_trn_prev_rt, q FROM f JOIN t ON t.company_name = f.company_name AND t.base_dt = f.base_dt JOIN days ON q - f.base_dt BETWEEN 90 AND 365
  QUALIFY row_number() OVER (PARTITION BY f.company_name, q ORDER BY f.base_dt DESC) = 1
),
p AS (
  SELECT known.*,
    (SELECT arg_max(stock_price, base_date) FROM u WHERE u.company_name = lower(known.company_name) AND base_date BETWEEN q - 7 AND q) AS a,
    (SELECT arg_max(stock_price, base_date) FROM u WHERE u.company_name = lower(known.company_name)
      AND base_date BETWEEN CAST(q + INTERVAL 3 MONTH AS DATE) - 7 AND CAST(q + INTERVAL 3 MONTH AS DATE)) AS b
  FROM known
),
held AS (SELECT *, 100 * (b - a) / a AS ret FROM p WHERE a > 0 AND b IS NOT NULL),
x AS ({_UNPIVOTED}),
g AS (
  SELECT *, 1 + (5 * (row_number() OVER (PARTITION BY ratio_name, q ORDER BY x, company_name) - 1)) // count(*) OVER (PARTITION BY ratio_name, q) AS group_no FROM x
)
SELECT ratio_name, q AS quarter_start, CAST(group_no AS INTEGER) AS group_no, count(*) AS companies, avg(ret) AS mean_return FROM g GROUP BY 1, 2, 3"""

# Spells of an inverted yield curve.
YIELD_CURVE_INVERSIONS_SQL = f"""
WITH p AS ({YIELD_EQUITY_PANEL_SQL}),
r AS (SELECT *, ust2y_closing - ust10y_closing AS gap FROM p WHERE ust2y_closing IS NOT NULL AND ust10y_closing IS NOT NULL),
k AS (SELECT *, count(*) FILTER (WHERE gap <= 0) OVER (ORDER BY base_dt) AS run FROM r),
s AS (SELECT min(base_dt) AS start_dt, max(base_dt) AS end_dt, count(*) AS spell_days, max(gap)::DECIMAL(10,3) AS max_gap FROM k WHERE gap > 0 GROUP BY run),
l AS (SELECT base_dt, usxc_closing::DOUBLE AS c FROM p WHERE usxc_closing IS NOT NULL),
z AS (
  SELECT s.*, (SELECT arg_max(c, base_dt) FROM l WHERE base_dt <= start_dt) AS a, (SELECT arg_max(c, base_dt) FROM l WHERE base_dt <= end_dt) AS b,
    (SELECT arg_max(c, base_dt) FROM l WHERE base_dt <= end_dt + 182) AS d, (SELECT max(base_dt) FROM p) AS last_dt FROM s
)
SELECT start_dt, end_dt, spell_days, max_gap, CASE WHEN a <> 0 THEN (b - a) / a * 100 END AS return_during,
  CASE WHEN b <> 0 AND last_dt >= end_dt + 182 THEN (d - b) / b * 100 END AS return_after FROM z"""
