"""Price versus fundamentals: nearest-date price matching, correlations and
least-squares regression of the share price on the financial ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import fixed_point_text
from marketlens.operators import stats
from marketlens.operators.fundamentals import valuation_quarters
from marketlens.operators.growth import daily_valuation, yearly_growth
from marketlens.operators.joins import join_ignore_case, nearest_date_join
from marketlens.plans.fundamentals import PAYLOADS_CTE, amount_sql, financial_ratio_build, parsed_payloads, statement_line_items
from marketlens.plans.quotes import EXPORT_LINES_CTE, usd_price_export
from marketlens.sources.sinks import write_csv

# Ratio columns in the order of the matched table and the regression.
MATCH_RATIOS = (
    "debt_rt",
    "crrt_rt",
    "smpl_crrt_rt",
    "cptl_rt",
    "intrs_cvrg_rt",
    "tot_ast_rtnd_ernng_rt",
    "ast_trn_rt",
    "opr_ast_trn_rt",
)
VARIABLES = ("stock_price", *MATCH_RATIOS)
MATCH_COLUMNS = ("base_dt", "stock_base_dt", "company_name", *VARIABLES)
TARGET = "stock_price"


def nearest_price_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company quarter with that company's USD close nearest in days (either
    direction, earlier date on ties); both dates kept."""
    return match_prices(financial_ratio_build(spark, tables_dir), usd_price_export(spark, tables_dir))


def match_prices(ratios: DataFrame, prices: DataFrame) -> DataFrame:
    """The nearest-date match of a ratio table and a price table, in the matched table's columns."""
    matched = nearest_date_join(
        ratios.select("company_name", "base_dt", *MATCH_RATIOS),
        prices,
        left_key="company_name",
        left_date="base_dt",
        right_key="company_name",
        right_date="base_date",
        right_values=["stock_price"],
        matched_date="stock_base_dt",
    )
    return matched.select(*MATCH_COLUMNS)


def same_day_price_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company quarters joined to the USD close of exactly the same date, names compared without case."""
    ratios = financial_ratio_build(spark, tables_dir).select("company_name", "base_dt", "debt_rt")
    prices = usd_price_export(spark, tables_dir).withColumnRenamed("company_name", "price_name")
    joined = join_ignore_case(ratios, prices, "company_name", "price_name", also_on=[("base_dt", "base_date")])
    return joined.select("company_name", "base_dt", "stock_price", "debt_rt")


def nearest_match_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: matched quarters, exact and forward matches, max and mean day distance."""
    m = nearest_price_match(spark, tables_dir)
    gap = F.abs(F.datediff("stock_base_dt", "base_dt"))
    return m.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("matched_quarters"),
        F.count_if(F.col("stock_base_dt") == F.col("base_dt")).alias("exact_matches"),
        F.count_if(F.col("stock_base_dt") > F.col("base_dt")).alias("forward_matches"),
        F.max(gap).cast("int").alias("max_distance_days"),
        F.avg(gap).alias("mean_distance_days"),
    )


def price_ratio_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the price with itself and each ratio, pooled over companies."""
    return matched_correlations(nearest_price_match(spark, tables_dir))


def matched_correlations(matched: DataFrame) -> DataFrame:
    """Correlations of the price with each variable of the matched table."""
    rows = stats.correlate_with(matched, TARGET, VARIABLES)
    return rows.select(F.lit(TARGET).alias("variable_1"), "variable_2", "correlation")


def write_price_ratio_correlations(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Save the nine correlations as one CSV report."""
    write_csv(price_ratio_correlations(spark, tables_dir), out_dir, single_file=True)


def ratio_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete correlations among the price and all eight ratios (81 rows)."""
    return stats.correlation_matrix(nearest_price_match(spark, tables_dir), VARIABLES)


def per_company_ratio_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the price with each variable within each company's matched quarters."""
    return stats.correlate_with(nearest_price_match(spark, tables_dir), TARGET, VARIABLES, group_by=["company_name"])


def ratio_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per numeric column of the matched table, before imputation."""
    return stats.null_counts(nearest_price_match(spark, tables_dir), VARIABLES)


def ratio_mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matched table with each NULL replaced by its column's whole-table mean."""
    return stats.impute_mean(nearest_price_match(spark, tables_dir), VARIABLES).select(*MATCH_COLUMNS)


def price_ratio_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of the price on the eight ratios with an intercept, after mean imputation.

    The moments of the mean-imputed table are taken straight from the matched
    table (see ``stats.ols_moments``), so the imputed rows are never built.
    """
    return stats.ols_terms(nearest_price_match(spark, tables_dir), TARGET, MATCH_RATIOS).drop("n_obs")


def price_ratio_fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall fit of the price-on-ratios regression."""
    return stats.ols_fit_summary(nearest_price_match(spark, tables_dir), TARGET, MATCH_RATIOS)


STAT_COLUMNS = ("coef_val", "std_err", "t_stat", "p_val", "lower_95", "upper_95")


def regression_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression table rendered as fixed-point text with six decimals."""
    return matched_report(nearest_price_match(spark, tables_dir))


def matched_report(matched: DataFrame) -> DataFrame:
    """The regression of the matched table as fixed-point text."""
    return stats.ols_terms(matched, TARGET, MATCH_RATIOS).select("indpn_vrbl", *[fixed_point_text(c, 6).alias(c) for c in STAT_COLUMNS])


def _in_term_order(df: DataFrame) -> DataFrame:
    """Sort regression rows 'const' first, then the features in model order."""
    terms = ["const", *MATCH_RATIOS]
    return df.orderBy(F.array_position(F.array(*[F.lit(t) for t in terms]), F.col("indpn_vrbl")))


def write_price_ratio_regression(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Print the missing values per column, then save the regression table as CSV
    (const first). Returns the profile that was printed."""
    profile = ratio_null_profile(spark, tables_dir)
    profile.show(truncate=False)
    write_csv(_in_term_order(price_ratio_regression(spark, tables_dir)), out_dir, single_file=True)
    return profile


def write_regression_report(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Save the six-decimal text report as CSV, const row first."""
    write_csv(_in_term_order(regression_report_text(spark, tables_dir)), out_dir, single_file=True)


def per_company_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-on-ratios model fitted separately for each company, gaps filled
    with that company's own column means."""
    matched = nearest_price_match(spark, tables_dir)
    return stats.ols_terms(matched, TARGET, MATCH_RATIOS, group_by=["company_name"])


def daily_valuation_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's market value, price to book and price to earnings on every trading
    day, from the quarter last reported by then."""
    quarters = valuation_quarters(parsed_payloads(spark, tables_dir))
    return daily_valuation(quarters, usd_price_export(spark, tables_dir))


def yearly_growth_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company quarter's growth over a year in revenue, profit and assets, beside its shares' return."""
    return yearly_growth(statement_line_items(spark, tables_dir), usd_price_export(spark, tables_dir))


# Matches from this date on test the price model; earlier ones train it.
BACKTEST_START = "2024-01-01"


def price_model_backtest(spark: SparkSession, tables_dir: str, start: str = BACKTEST_START) -> DataFrame:
    """Share prices matched from ``start`` on, as the price-on-ratios model of earlier matches estimates them."""
    matched = nearest_price_match(spark, tables_dir)
    later = F.col("stock_base_dt") >= F.lit(start).cast("date")
    rows = stats.linear_predictions(matched.filter(~later), matched.filter(later), TARGET, MATCH_RATIOS, "predicted_price")
    return rows.select("company_name", "base_dt", "stock_base_dt", "stock_price", "predicted_price")


def price_model_errors(spark: SparkSession, tables_dir: str, start: str = BACKTEST_START) -> DataFrame:
    """One row: the model's mean absolute error, and that of always naming the mean training price."""
    matched = nearest_price_match(spark, tables_dir)
    mean = matched.filter(F.col("stock_base_dt") < F.lit(start).cast("date")).agg(F.avg(TARGET).alias("_mean"))
    tested = price_model_backtest(spark, tables_dir, start).crossJoin(F.broadcast(mean))
    return tested.agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.abs(F.col(TARGET) - F.col("predicted_price"))).alias("model_error"),
        F.avg(F.abs(F.col(TARGET) - F.col("_mean"))).alias("mean_price_error"),
    )


# ----------------------------------------------------------------- oracle SQL

MATCH_CTE = (
    PAYLOADS_CTE
    + ","
    + EXPORT_LINES_CTE
    + """,
pairs AS (
  SELECT r.*, u.base_date AS stock_base_dt, u.stock_price,
    row_number() OVER (PARTITION BY r.company_name, r.base_dt ORDER BY abs(u.base_date - r.base_dt), u.base_date) AS rn
  FROM ratios r JOIN usd u ON lower(r.company_name) = u.company_name
),
matched AS (SELECT """
    + ", ".join(MATCH_COLUMNS)
    + """ FROM pairs WHERE rn = 1)
"""
)


def _pearson_sql(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


# Nearest-date match of prices to statement quarters (all pairs ranked).
NEAREST_PRICE_MATCH_SQL = "WITH " + MATCH_CTE + "SELECT * FROM matched"

# Exact-date match.
SAME_DAY_PRICE_MATCH_SQL = (
    "WITH " + PAYLOADS_CTE + "," + EXPORT_LINES_CTE + """
SELECT r.company_name, r.base_dt, u.stock_price, r.debt_rt
FROM ratios r JOIN usd u ON lower(r.company_name) = lower(u.company_name) AND r.base_dt = u.base_date"""
)

# Distance summary.
NEAREST_MATCH_DISTANCE_SUMMARY_SQL = (
    "WITH " + MATCH_CTE + """
SELECT company_name, count(*) AS matched_quarters,
  count(*) FILTER (WHERE stock_base_dt = base_dt) AS exact_matches,
  count(*) FILTER (WHERE stock_base_dt > base_dt) AS forward_matches,
  CAST(max(abs(stock_base_dt - base_dt)) AS INTEGER) AS max_distance_days,
  avg(abs(stock_base_dt - base_dt)) AS mean_distance_days
FROM matched GROUP BY 1"""
)

# Pooled correlations with the price.
PRICE_RATIO_CORRELATIONS_SQL = (
    "WITH " + MATCH_CTE + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT 'stock_price' AS variable_1, '{v}' AS variable_2, {_pearson_sql('stock_price', v)} AS correlation FROM matched"
        for v in VARIABLES
    )
    + ")"
)

# Full correlation matrix.
RATIO_CORRELATION_MATRIX_SQL = (
    "WITH " + MATCH_CTE + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS variable_1, '{b}' AS variable_2, regr_count({a}, {b}) AS paired_rows, {_pearson_sql(a, b)} AS correlation FROM matched"
        for a in VARIABLES
        for b in VARIABLES
    )
    + ")"
)

# Per-company correlations.
PER_COMPANY_RATIO_CORRELATIONS_SQL = (
    "WITH " + MATCH_CTE + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT company_name, '{v}' AS variable_2, regr_count(stock_price, {v}) AS paired_rows, "
        f"{_pearson_sql('stock_price', v)} AS correlation FROM matched GROUP BY company_name"
        for v in VARIABLES
    )
    + ")"
)

# Missing values per column.
RATIO_NULL_PROFILE_SQL = (
    "WITH " + MATCH_CTE + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{v}' AS column_name, count(*) FILTER (WHERE {v} IS NULL) AS null_count, count(*) AS row_count FROM matched"
        for v in VARIABLES
    )
    + ")"
)

# Mean imputation.
RATIO_MEAN_IMPUTE_SQL = (
    "WITH " + MATCH_CTE + " SELECT base_dt, stock_base_dt, company_name, "
    + ", ".join(f"coalesce({v}, avg({v}) OVER ()) AS {v}" for v in VARIABLES)
    + " FROM matched"
)

# Valuation per company and trading day.
DAILY_VALUATION_PANEL_SQL = (
    "WITH " + PAYLOADS_CTE + "," + EXPORT_LINES_CTE + """,
q AS (
  SELECT b.company_name, b.base_dt, """
    + ", ".join(f"{amount_sql(key, source)} AS {name}" for name, key, source in (("tot_cptl", "totalShareholderEquity", "b.fields"), ("shares", "commonStockSharesOutstanding", "b.fields"), ("earnings", "netIncome", "i.fields")))
    + """
  FROM (SELECT * FROM firsts WHERE kind = 'BALANCE_SHEET') b
  LEFT JOIN (SELECT * FROM firsts WHERE kind = 'INCOME_STATEMENT') i ON i.company_name = b.company_name AND i.base_dt = b.base_dt
  WHERE coalesce(b.fields['reportedCurrency'], 'USD') = 'USD'
),
y AS (
  SELECT *, lead(base_dt) OVER w AS next_dt,
    CASE WHEN count(earnings) OVER four = 4 AND base_dt - lag(base_dt, 3) OVER w <= 300 THEN sum(earnings) OVER four END AS year_earnings
  FROM q WINDOW w AS (PARTITION BY company_name ORDER BY base_dt), four AS (PARTITION BY company_name ORDER BY base_dt ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT y.company_name, u.base_date, y.base_dt AS fiscal_dt, u.stock_price, u.stock_price * shares AS market_value,
  CASE WHEN tot_cptl <> 0 THEN u.stock_price * shares / tot_cptl END AS price_to_book,
  CASE WHEN year_earnings <> 0 THEN u.stock_price * shares / year_earnings END AS price_to_earnings
FROM y JOIN usd u ON u.company_name = lower(y.company_name) AND u.base_date >= y.base_dt AND (y.next_dt IS NULL OR u.base_date < y.next_dt)"""
)


def _growth_sql(column: str) -> str:
    return f"CASE WHEN b.{column} > 0 THEN 100 * (a.{column} - b.{column}) / b.{column} END"


# Yearly growth of company quarters, every earlier quarter compared.
YEARLY_GROWTH_PANEL_SQL = (
    "WITH " + PAYLOADS_CTE + "," + EXPORT_LINES_CTE + f""",
q AS (
  SELECT i.*, (
    SELECT arg_max(u.stock_price, u.base_date) FROM usd u
    WHERE u.company_name = lower(i.company_name) AND u.base_date BETWEEN i.base_dt - 7 AND i.base_dt
  ) AS stock_price
  FROM items i
)
SELECT a.company_name, a.base_dt, b.base_dt AS prior_dt, {_growth_sql("tot_revenue")} AS revenue_growth,
  {_growth_sql("oprtn_prft")} AS profit_growth, {_growth_sql("tot_ast")} AS asset_growth, {_growth_sql("stock_price")} AS price_return
FROM q a JOIN q b ON a.company_name = b.company_name AND a.base_dt - b.base_dt BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY a.company_name, a.base_dt ORDER BY b.base_dt DESC) = 1"""
)
