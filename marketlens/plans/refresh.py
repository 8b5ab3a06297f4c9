"""The whole market refresh from one entry point, restartable after a failure.

Stages run in dependency order (quotes, volatility, statements, comments, then
the joined analytics tables) and each writes one folder under the output root.
A stage whose folder carries the stage marker (written after the stage's
write finished) is skipped on a rerun,
so a restart resumes at the first stage that did not finish. Later stages read
the stored outputs of earlier ones, as the warehouse tables were read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import stats
from marketlens.plans import analysis, forum, fundamentals, panels, quotes, sentiment, volatility
from marketlens.session import has_marker, new_run_dir, write_marker
from marketlens.sources.files import read_csv_exports
from marketlens.sources.sinks import write_csv, write_per_symbol

STAGE_MARKER = "_STAGE_DONE"

Stage = tuple[str, str, Callable[[SparkSession, str, str], None], Callable[[SparkSession, str], DataFrame]]


def _parquet(build: Callable[[SparkSession, str], DataFrame]):
    def write(spark: SparkSession, tables_dir: str, out: str) -> None:
        build(spark, tables_dir).write.mode("overwrite").parquet(out)

    return write


def _stage_root(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def stages(out_root: str) -> list[Stage]:
    """(name, format, writer, reader) for every stage, in run order."""

    def stored(name: str) -> Callable[[SparkSession, str], DataFrame]:
        return lambda spark, _d: spark.read.parquet(_stage_root(out_root, name))

    def market_sentiment(spark, d):
        typed, share = stored("quotes/typed")(spark, d), stored("comments/daily_share")(spark, d)
        closes = lambda s, n: typed.filter(F.col("symbol") == s).select("base_dt", F.col("closing_price").alias(n))
        return (
            closes(panels.NASDAQ, "nasdaq_closing_price")
            .join(closes(panels.SPY, "spy_closing_price"), "base_dt")
            .join(share, "base_dt")
        )

    def volatility_sentiment(spark, d):
        vol, share = stored("volatility/table")(spark, d), stored("comments/daily_share")(spark, d)
        vix = vol.filter((F.col("series") == panels.VIX) & F.col("closing_price").isNotNull()).groupBy("base_dt").agg(
            F.max("closing_price").alias("vix_closing_price")
        )
        return vix.join(share, "base_dt")

    def sentiment_correlations(spark, d):
        m, v = stored("analytics/market_sentiment")(spark, d), stored("analytics/volatility_sentiment")(spark, d)
        agg = lambda df, s, c: df.agg(
            F.lit(s).alias("series"),
            stats.paired_count(c, "positive_percentage").alias("paired_days"),
            stats.pearson(c, "positive_percentage").alias("correlation"),
        )
        return (
            agg(m, "nasdaq", "nasdaq_closing_price")
            .unionByName(agg(m, "spy", "spy_closing_price"))
            .unionByName(agg(v, "vix", "vix_closing_price"))
        )

    def yield_panel(spark, d):
        return panels.numbered_panel(panels.align_series(stored("quotes/typed")(spark, d)))

    def yield_correlations(spark, d):
        return panels.panel_correlations(stored("analytics/yield_panel")(spark, d))

    def price_matches(spark, _d):
        read = lambda name, columns: read_csv_exports(spark, _stage_root(out_root, name), columns)
        ratios = read("statements/ratios", ", ".join(f"{c} {'string' if c == 'company_name' else 'date' if c == 'base_dt' else 'double'}" for c in fundamentals.RATIO_COLUMNS))
        prices = read("quotes/usd_prices", "company_name string, base_date date, stock_price double")
        return analysis.match_prices(ratios, prices.select("company_name", "base_date", "stock_price"))

    def price_correlations(spark, d):
        return analysis.matched_correlations(stored("analytics/price_matches")(spark, d))

    def regression_report(spark, d):
        return analysis.matched_report(stored("analytics/price_matches")(spark, d))

    def collect(spark, d, out):
        forum.collect_labelled_comments(forum.labelled_rows(spark, d), out)

    def csv_per_symbol(build):
        return lambda spark, d, out: write_per_symbol(build(spark, d), out, key="company_name")

    def csv(build, single=False):
        return lambda spark, d, out: write_csv(build(spark, d), out, single_file=single)

    return [
        ("quotes/usd_prices", "csv", csv_per_symbol(quotes.usd_price_export), None),
        ("quotes/daily_moves", "csv", csv_per_symbol(quotes.daily_move_export), None),
        ("quotes/typed", "parquet", _parquet(quotes.typed_quote_load), None),
        ("volatility/history", "csv", csv(volatility.volatility_history_transform), None),
        ("volatility/table", "parquet", _parquet(volatility.volatility_table_rename), None),
        ("statements/ratios", "csv", csv(fundamentals.financial_ratio_build), None),
        ("statements/completeness", "parquet", _parquet(fundamentals.statement_completeness_gate), None),
        ("comments/collection", "csv", collect, None),
        ("comments/daily_share", "parquet", _parquet(sentiment.daily_positive_share), None),
        ("analytics/yield_panel", "parquet", _parquet(yield_panel), None),
        ("analytics/yield_correlations", "parquet", _parquet(yield_correlations), None),
        ("analytics/market_sentiment", "parquet", _parquet(market_sentiment), None),
        ("analytics/volatility_sentiment", "parquet", _parquet(volatility_sentiment), None),
        ("analytics/sentiment_correlations", "parquet", _parquet(sentiment_correlations), None),
        ("analytics/price_matches", "parquet", _parquet(price_matches), None),
        ("analytics/price_ratio_correlations", "csv", csv(price_correlations, single=True), None),
        ("analytics/regression_report", "csv", csv(regression_report, single=True), None),
    ]


def _count(spark: SparkSession, path: str, fmt: str) -> int:
    if fmt == "csv":
        return read_csv_exports(spark, path).count()
    return spark.read.parquet(path).count()


def run_full_refresh(spark: SparkSession, tables_dir: str, out_root: str, stop_after: str | None = None) -> DataFrame:
    """Run every stage not yet committed under ``out_root``; return the run manifest.

    The manifest has one row per stage: name, folder, format, whether this run
    wrote it (False when a previous run had committed it), and its row count.
    ``stop_after`` ends the run after the named stage, to rehearse a restart.
    """
    manifest = []
    for name, fmt, write, _ in stages(out_root):
        out = _stage_root(out_root, name)
        ran = not has_marker(spark, out, STAGE_MARKER)
        if ran:
            write(spark, tables_dir, out)
            write_marker(spark, out, STAGE_MARKER)
        manifest.append((name, out, fmt, ran, _count(spark, out, fmt)))
        if stop_after == name:
            break
    schema = "stage string, path string, format string, written boolean, row_count bigint"
    return spark.createDataFrame(manifest, schema)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh into a fresh run folder and return its manifest."""
    return run_full_refresh(spark, tables_dir, new_run_dir(spark, "full_refresh_run"))
