"""Date-aligned panels: yields versus equities, index series in USD, and the
daily positive-comment share joined to market and volatility closes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import stats
from marketlens.operators.joins import align_on_spine, next_date_match
from marketlens.operators.ranking import number_rows
from marketlens.operators.sentiment import share_dispersion, weekly_share_momentum
from marketlens.plans.forum import ALL_COMMENTS_CTE, daily_share, voted_comments
from marketlens.plans.quotes import TYPED_LINES_CTE, EXPORT_LINES_CTE, daily_move_export, typed_quote_load, usd_price_export
from marketlens.plans.raw_schema import RAW_SCHEMA, rebuild_series
from marketlens.plans.sentiment import LABELLED_CTE, daily_positive_share
from marketlens.plans.volatility import INDEX_CTE, volatility_table_rename
from marketlens.sources.sinks import ensure_database, rebuild_table, stage_table

SPINE = "ust2y=x"
YIELDS = (("ust2y=x", "ust2y"), ("ust10y=x", "ust10y"))
EQUITIES = (("usxi", "usxi"), ("usxc", "usxc"), ("usxb", "usxb"))
PANEL_SERIES = YIELDS + EQUITIES
PANEL_COLUMNS = tuple(f"{n}_closing" for _, n in PANEL_SERIES)
NASDAQ, SPY, VIX = "usxc", "usxb", "VOLX"


def align_series(typed: DataFrame) -> DataFrame:
    """The panel's rows, without their numbers, from typed quotes."""
    return align_on_spine(
        typed,
        key="symbol",
        date="base_dt",
        value="closing_price",
        spine_key=SPINE,
        keys=[s for s, _ in PANEL_SERIES],
        names=list(PANEL_COLUMNS),
    )


def _aligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_series(typed_quote_load(spark, tables_dir, equities=False))


def numbered_panel(aligned: DataFrame) -> DataFrame:
    """The panel with an id that counts its rows in date order."""
    return number_rows(aligned, [F.col("base_dt")], name="id").select("id", "base_dt", *PANEL_COLUMNS)


def yield_equity_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two Treasury yields and three US equity closes on the 2-year yield's calendar."""
    return numbered_panel(_aligned_series(spark, tables_dir))


def rebuild_yield_panel(spark: SparkSession, tables_dir: str, database: str = "analytics", raw_database: str = RAW_SCHEMA) -> DataFrame:
    """Load the five series as typed tables, then recreate the panel table from them."""
    series = reduce(DataFrame.unionByName, rebuild_series(spark, tables_dir, raw_database).values())
    ensure_database(spark, database)
    return rebuild_table(numbered_panel(align_series(series)), f"{database}.yield_equity_panel")


def yield_equity_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yield against each equity over the panel, centred and scaled on all of
    each column's own values; one row, decimal(10,3)."""
    return panel_correlations(_aligned_series(spark, tables_dir))


def panel_correlations(panel: DataFrame) -> DataFrame:
    """The one-row correlation table of a yield and equity panel."""
    cols = [
        stats.gap_correlation(f"{x}_closing", f"{y}_closing").cast("decimal(10,3)").alias(f"{x}_{y}")
        for _, x in YIELDS
        for _, y in EQUITIES
    ]
    return panel.agg(*cols).select(F.lit(1).cast("bigint").alias("id"), "*")


def store_yield_correlations(spark: SparkSession, tables_dir: str, database: str = "analytics") -> DataFrame:
    """Rebuild the panel table, then store the one-row correlation table of what it holds."""
    panel = rebuild_yield_panel(spark, tables_dir, database)
    return rebuild_table(panel_correlations(panel), f"{database}.yield_equity_correlations")


def panel_with_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with each column's whole-panel mean attached to every row."""
    panel = _aligned_series(spark, tables_dir).select("base_dt", *PANEL_COLUMNS)
    return stats.attach_means(panel, PANEL_COLUMNS, [c.replace("_closing", "_mean") for c in PANEL_COLUMNS])


def market_wide_yield_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel's yield statistic for every non-yield series against both yields.

    The yields become one row per spine date (bounded by the calendar, so Spark
    can broadcast it); every other series is left-joined to it by date and all
    statistics come from one grouped aggregation per series, with means and
    sums of squares taken over that series' spine-date values only.
    """
    typed = typed_quote_load(spark, tables_dir).select(
        "symbol", "base_dt", F.col("closing_price").cast("double").alias("v")
    )
    yield_symbols = [s for s, _ in YIELDS]
    names = [n for _, n in YIELDS]
    # Yields are market-wide series, so they are taken without reading the equities again.
    market = typed_quote_load(spark, tables_dir, equities=False).select("symbol", "base_dt", F.col("closing_price").cast("double").alias("v"))
    yields = (
        market.filter(F.col("symbol").isin(yield_symbols))
        .groupBy("base_dt")
        .agg(
            F.max(F.when(F.col("symbol") == SPINE, F.lit(True))).alias("_spine"),
            *[F.max(F.when(F.col("symbol") == s, F.col("v"))).alias(n) for s, n in YIELDS],
        )
        .filter(F.col("_spine"))
    )
    y_stats = yields.agg(
        *[F.avg(n).alias(f"{n}_my") for n in names],
        *[(F.var_pop(n) * F.count(n)).alias(f"{n}_ssy") for n in names],
    )
    xs = typed.filter(~F.col("symbol").isin(yield_symbols)).join(yields, on="base_dt", how="left")
    on_spine = F.when(F.col("_spine"), F.col("v"))
    aggs = [F.avg(on_spine).alias("mx"), (F.var_pop(on_spine) * F.count(on_spine)).alias("ssx")]
    for n in names:
        aggs += [
            F.regr_count("v", n).alias(f"{n}_n"),
            F.regr_sxy("v", n).alias(f"{n}_sxy"),
            F.regr_avgx("v", n).alias(f"{n}_py"),
            F.regr_avgy("v", n).alias(f"{n}_px"),
        ]
    per = xs.groupBy("symbol").agg(*aggs).crossJoin(F.broadcast(y_stats))
    rows = []
    for s, n in YIELDS:
        cnt = F.col(f"{n}_n")
        sxy = F.col(f"{n}_sxy") + cnt * (F.col(f"{n}_px") - F.col("mx")) * (F.col(f"{n}_py") - F.col(f"{n}_my"))
        den = F.col("ssx") * F.col(f"{n}_ssy")
        rows.append(
            F.struct(
                F.lit(s).alias("yield_symbol"),
                cnt.cast("bigint").alias("paired_days"),
                F.when((cnt > 0) & (den > 0), sxy / F.sqrt(den)).alias("correlation"),
            )
        )
    return per.select("symbol", F.explode(F.array(*rows)).alias("_r")).select("symbol", "_r.*")


def market_sentiment_panel(spark: SparkSession, tables_dir: str, share: DataFrame | None = None) -> DataFrame:
    """Two US equity closes and the daily positive share on dates present in all three.

    Both closes come from one pivot aggregation of the typed table by date.
    """
    typed = typed_quote_load(spark, tables_dir, equities=False).filter(F.col("symbol").isin([NASDAQ, SPY]))
    share = share if share is not None else daily_positive_share(spark, tables_dir)
    closes = (
        typed.groupBy("base_dt")
        .agg(
            F.max(F.when(F.col("symbol") == NASDAQ, F.col("closing_price"))).alias("nasdaq_closing_price"),
            F.max(F.when(F.col("symbol") == SPY, F.col("closing_price"))).alias("spy_closing_price"),
        )
        .filter(F.col("nasdaq_closing_price").isNotNull() & F.col("spy_closing_price").isNotNull())
    )
    return closes.join(share, on="base_dt", how="inner").select(
        "base_dt", "nasdaq_closing_price", "spy_closing_price", "positive_percentage"
    )


def volatility_sentiment_panel(spark: SparkSession, tables_dir: str, share: DataFrame | None = None) -> DataFrame:
    """The volatility index close and the daily positive share on shared dates."""
    share = share if share is not None else daily_positive_share(spark, tables_dir)
    vix = (
        volatility_table_rename(spark, tables_dir)
        .filter((F.col("series") == VIX) & F.col("closing_price").isNotNull())
        .groupBy("base_dt")
        .agg(F.max("closing_price").alias("vix_closing_price"))
    )
    return vix.join(share, on="base_dt", how="inner").select("base_dt", "vix_closing_price", "positive_percentage")


def store_sentiment_panels(spark: SparkSession, tables_dir: str, database: str = "analytics") -> tuple[DataFrame, DataFrame]:
    """Compute the daily share once (checkpointed), then store both sentiment panels."""
    ensure_database(spark, database)
    share = stage_table(daily_positive_share(spark, tables_dir), "daily_positive_share")
    market = rebuild_table(market_sentiment_panel(spark, tables_dir, share), f"{database}.market_sentiment")
    vol = rebuild_table(volatility_sentiment_panel(spark, tables_dir, share), f"{database}.volatility_sentiment")
    return market, vol


def sentiment_panel_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily share with the two equity closes and the volatility close."""
    share = daily_positive_share(spark, tables_dir)
    market = market_sentiment_panel(spark, tables_dir, share)
    vol = volatility_sentiment_panel(spark, tables_dir, share)

    def stat(series: str, close: str) -> Column:
        return F.struct(
            F.lit(series).alias("series"),
            stats.paired_count(close, "positive_percentage").alias("paired_days"),
            stats.pearson(close, "positive_percentage").alias("correlation"),
        )

    equities = market.agg(F.array(stat("nasdaq", "nasdaq_closing_price"), stat("spy", "spy_closing_price")).alias("_r"))
    return (
        equities.select(F.explode("_r").alias("_s"))
        .select("_s.*")
        .unionByName(vol.agg(stat("vix", "vix_closing_price").alias("_s")).select("_s.*"))
    )


def sector_volatility_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily positive share with every volatility index's close.

    Extends the single-index sentiment panel to the market-wide and sector
    indices: per series, dates with a close (largest close when distinct rows
    share a date) and a non-null share are paired.
    """
    share = daily_positive_share(spark, tables_dir).filter(F.col("positive_percentage").isNotNull())
    closes = (
        volatility_table_rename(spark, tables_dir)
        .filter(F.col("closing_price").isNotNull())
        .groupBy("series", "base_dt")
        .agg(F.max("closing_price").alias("close"))
    )
    paired = closes.join(share, on="base_dt", how="inner")
    return paired.groupBy("series").agg(
        stats.paired_count("close", "positive_percentage").alias("paired_days"),
        stats.pearson("close", "positive_percentage").alias("correlation"),
    )


def _composite_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_move_export(spark, tables_dir, equities=False).filter(
        (F.col("company_name") == NASDAQ) & F.col("fluctuation_value").isNotNull()
    ).select(F.col("base_date"), "fluctuation_value")


def sentiment_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily share with the composite index's exported change on the same day."""
    share = daily_positive_share(spark, tables_dir).filter(F.col("positive_percentage").isNotNull())
    moves = _composite_moves(spark, tables_dir).withColumnRenamed("base_date", "base_dt")
    days = share.join(moves, on="base_dt", how="inner")
    return days.agg(
        stats.paired_count("positive_percentage", "fluctuation_value").alias("paired_days"),
        stats.pearson("positive_percentage", "fluctuation_value").alias("correlation"),
    )


def sentiment_next_day_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each day's share with the composite index's change on the next trading day."""
    share = daily_positive_share(spark, tables_dir).filter(F.col("positive_percentage").isNotNull())
    moves = _composite_moves(spark, tables_dir)
    paired = next_date_match(share, "base_dt", moves, "base_date", ["fluctuation_value"], matched_date="trade_dt")
    return paired.agg(
        stats.paired_count("positive_percentage", "fluctuation_value").alias("paired_days"),
        stats.pearson("positive_percentage", "fluctuation_value").alias("correlation"),
    )


LEAD_LAG_DAYS = tuple(range(-5, 6))


def sentiment_lead_lag_correlation(spark: SparkSession, tables_dir: str, offsets=LEAD_LAG_DAYS) -> DataFrame:
    """Correlation of the daily share with the composite index's change k trading
    days away, for each offset k: does sentiment lead the market or follow it?

    Trading days are the composite's days with an exported change, numbered in
    date order. Each share day is anchored on the last trading day on or before it,
    which is offset 0; offset 1 is the first one after it (the next-day pairing),
    negative offsets are earlier market days (sentiment following the market), larger
    ones later days. A share day counts at every offset that has a trading day. Offsets are matched by an
    equi-join on the day number, so the work is one row per share day and
    offset.
    """
    share = daily_positive_share(spark, tables_dir).filter(F.col("positive_percentage").isNotNull())
    days = number_rows(_composite_moves(spark, tables_dir), order=["base_date"], name="day_no")
    anchored = next_date_match(share, "base_dt", days, "base_date", ["day_no"], matched_date="_next_dt")
    # Share days from the last trading day on have none after them.
    last = days.agg(F.max("base_date").alias("_last"), F.max("day_no").alias("_anchor"))
    ended = share.crossJoin(F.broadcast(last)).filter(F.col("base_dt") >= F.col("_last")).select("positive_percentage", "_anchor")
    anchors = anchored.select("positive_percentage", (F.col("day_no") - 1).alias("_anchor")).unionByName(ended)
    shifted = anchors.select(
        "positive_percentage",
        F.explode(F.array(*[F.lit(int(k)) for k in offsets])).alias("offset_days"),
        "_anchor",
    ).select("positive_percentage", "offset_days", (F.col("_anchor") + F.col("offset_days")).alias("day_no"))
    paired = shifted.join(days.select("day_no", "fluctuation_value"), on="day_no", how="inner")
    return paired.groupBy("offset_days").agg(
        stats.paired_count("positive_percentage", "fluctuation_value").alias("paired_days"),
        stats.pearson("positive_percentage", "fluctuation_value").alias("correlation"),
    )


def forum_sentiment_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday-started week, how far the forums' positive shares lie apart, beside the
    volatility index's highest close: do forums disagree more in volatile weeks?

    Over the forums with labelled comments that week: their count, the lowest and
    highest pooled share, and the sample standard deviation of the shares (NULL for a
    single forum). ``base_dt`` is the week's Monday. Few forums open a thread on the
    same day, so single days would hardly ever have two shares to compare.
    """
    week = F.trunc("base_dt", "week").alias("base_dt")
    closes = volatility_table_rename(spark, tables_dir).filter(F.col("series") == VIX).select(
        week, F.col("closing_price").alias("close")
    )
    votes = voted_comments(spark, tables_dir).select("forum", week, "comment_sentiment")
    return share_dispersion(daily_share(votes), closes)


def weekly_sentiment_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each forum's positive share, with the composite
    index's close-to-close change over the same week beside it.

    Weeks start on Monday. A forum's week pools all its daily-thread
    comments, so every labelled comment weighs the same whatever its day. The
    week before is the previous calendar week (NULL when the forum had
    none then); the composite's change is 100 × (last close of the week /
    last close of the week before − 1), NULL when either week has no close.
    Both earlier weeks are reached by an equi-join on the week shifted by seven
    days, so no window has to hold a whole forum or the whole calendar.
    """
    closes = usd_price_export(spark, tables_dir, equities=False).filter(F.col("company_name") == NASDAQ).select(
        "base_date", F.col("stock_price").alias("close")
    )
    return weekly_share_momentum(voted_comments(spark, tables_dir), closes, keys=["forum"])


# ----------------------------------------------------------------- oracle SQL

TYPED_BEST_CTE = TYPED_LINES_CTE + """,
tbest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, base_dt ORDER BY line_no, close_dec, open_dec, high_dec, low_dec, volume_text, change_text) AS trn
    FROM checked WHERE len(violations) = 0
  ) WHERE trn = 1
),
panel AS (
  SELECT row_number() OVER (ORDER BY s.base_dt) AS id, s.base_dt,
    max(t.close_dec) FILTER (WHERE t.symbol = 'ust2y=x') AS ust2y_closing,
    max(t.close_dec) FILTER (WHERE t.symbol = 'ust10y=x') AS ust10y_closing,
    max(t.close_dec) FILTER (WHERE t.symbol = 'usxi') AS usxi_closing,
    max(t.close_dec) FILTER (WHERE t.symbol = 'usxc') AS usxc_closing,
    max(t.close_dec) FILTER (WHERE t.symbol = 'usxb') AS usxb_closing
  FROM (SELECT DISTINCT base_dt FROM tbest WHERE symbol = 'ust2y=x') s
  LEFT JOIN tbest t ON t.base_dt = s.base_dt
  GROUP BY s.base_dt
)
"""

# Yield and equity panel.
YIELD_EQUITY_PANEL_SQL = "WITH " + TYPED_BEST_CTE + "SELECT * FROM panel"


def _gap_sql(x: str, y: str) -> str:
    sxy = (
        f"(sum(({x} - mx_{x}) * ({y} - mx_{y})))"
    )
    return (
        f"CASE WHEN count(CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN 1 END) > 0 "
        f"AND sum(({x} - mx_{x}) ^ 2) * sum(({y} - mx_{y}) ^ 2) > 0 "
        f"THEN CAST({sxy} / sqrt(sum(({x} - mx_{x}) ^ 2) * sum(({y} - mx_{y}) ^ 2)) AS DECIMAL(10,3)) END"
    )


_PANEL_COLS = ("ust2y_closing", "ust10y_closing", "usxi_closing", "usxc_closing", "usxb_closing")

# Yield versus equity correlations (literal two-pass form).
YIELD_EQUITY_CORRELATIONS_SQL = (
    "WITH " + TYPED_BEST_CTE + ", pm AS (SELECT *, "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) OVER () AS mx_{c}" for c in _PANEL_COLS)
    + " FROM panel) SELECT CAST(1 AS BIGINT) AS id, "
    + ", ".join(
        _gap_sql(f"{x}_closing", f"{y}_closing") + f" AS {x}_{y}"
        for x in ("ust2y", "ust10y")
        for y in ("usxi", "usxc", "usxb")
    )
    + " FROM pm"
)

# Panel with whole-table means.
PANEL_WITH_MEANS_SQL = (
    "WITH " + TYPED_BEST_CTE + " SELECT base_dt, " + ", ".join(_PANEL_COLS) + ", "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) OVER () AS {c.replace('_closing', '_mean')}" for c in _PANEL_COLS)
    + " FROM panel"
)

# Every non-yield series against both yields on the spine.
MARKET_WIDE_YIELD_CORRELATIONS_SQL = (
    "WITH " + TYPED_BEST_CTE + """,
sp AS (SELECT DISTINCT base_dt FROM tbest WHERE symbol = 'ust2y=x'),
v AS (SELECT symbol, base_dt, CAST(close_dec AS DOUBLE) AS v FROM tbest WHERE base_dt IN (SELECT base_dt FROM sp)),
xs AS (SELECT * FROM v WHERE symbol NOT IN ('ust2y=x', 'ust10y=x')),
ys AS (SELECT symbol AS yield_symbol, base_dt, v AS y FROM v WHERE symbol IN ('ust2y=x', 'ust10y=x')),
syms AS (SELECT DISTINCT symbol FROM tbest WHERE symbol NOT IN ('ust2y=x', 'ust10y=x')),
grid AS (SELECT symbol, yield_symbol FROM syms CROSS JOIN (VALUES ('ust2y=x'), ('ust10y=x')) t(yield_symbol)),
mx AS (SELECT symbol, avg(v) AS mx FROM xs GROUP BY 1),
my AS (SELECT yield_symbol, avg(y) AS my FROM ys GROUP BY 1),
ssx AS (SELECT xs.symbol, sum((v - mx) ^ 2) AS ssx FROM xs JOIN mx USING (symbol) GROUP BY 1),
ssy AS (SELECT ys.yield_symbol, sum((y - my) ^ 2) AS ssy FROM ys JOIN my USING (yield_symbol) GROUP BY 1),
pr AS (
  SELECT xs.symbol, ys.yield_symbol, count(*) AS n, sum((v - mx) * (y - my)) AS sxy
  FROM xs JOIN ys USING (base_dt) JOIN mx USING (symbol) JOIN my USING (yield_symbol)
  GROUP BY 1, 2
)
SELECT g.symbol, g.yield_symbol, coalesce(pr.n, 0) AS paired_days,
  CASE WHEN coalesce(pr.n, 0) > 0 AND ssx * ssy > 0 THEN pr.sxy / sqrt(ssx * ssy) END AS correlation
FROM grid g LEFT JOIN pr USING (symbol, yield_symbol) LEFT JOIN ssx USING (symbol) LEFT JOIN ssy USING (yield_symbol)"""
)

SENTIMENT_CTE = TYPED_BEST_CTE + "," + LABELLED_CTE + "," + INDEX_CTE + """,
msp AS (
  SELECT n.base_dt, n.close_dec AS nasdaq_closing_price, s.close_dec AS spy_closing_price, sh.positive_percentage
  FROM tbest n JOIN tbest s ON n.base_dt = s.base_dt AND n.symbol = 'usxc' AND s.symbol = 'usxb'
  JOIN share sh ON sh.base_dt = n.base_dt
),
vsp AS (
  SELECT v.base_dt, v.vix_closing_price, sh.positive_percentage
  FROM (SELECT date AS base_dt, max(close_price) AS vix_closing_price FROM vt WHERE series = 'VOLX' AND close_price IS NOT NULL GROUP BY 1) v
  JOIN share sh ON sh.base_dt = v.base_dt
)
"""

# Equity closes with the daily share.
MARKET_SENTIMENT_PANEL_SQL = "WITH " + SENTIMENT_CTE + "SELECT * FROM msp"

# Volatility close with the daily share.
VOLATILITY_SENTIMENT_PANEL_SQL = "WITH " + SENTIMENT_CTE + "SELECT * FROM vsp"


def _pearson_cast(y: str, x: str) -> str:
    y, x = f"CAST({y} AS DOUBLE)", f"CAST({x} AS DOUBLE)"
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


# Correlations over the stored sentiment panels.
SENTIMENT_PANEL_CORRELATIONS_SQL = (
    "WITH " + SENTIMENT_CTE + f"""
SELECT 'nasdaq' AS series, regr_count(CAST(nasdaq_closing_price AS DOUBLE), CAST(positive_percentage AS DOUBLE)) AS paired_days,
  {_pearson_cast('nasdaq_closing_price', 'positive_percentage')} AS correlation FROM msp
UNION ALL
SELECT 'spy', regr_count(CAST(spy_closing_price AS DOUBLE), CAST(positive_percentage AS DOUBLE)),
  {_pearson_cast('spy_closing_price', 'positive_percentage')} FROM msp
UNION ALL
SELECT 'vix', regr_count(vix_closing_price, CAST(positive_percentage AS DOUBLE)),
  {_pearson_cast('vix_closing_price', 'positive_percentage')} FROM vsp"""
)

# Same-day share against the composite change.
SENTIMENT_RETURN_CORRELATION_SQL = (
    "WITH " + EXPORT_LINES_CTE + "," + LABELLED_CTE + f""",
d AS (
  SELECT sh.positive_percentage, m.fluctuation_value FROM share sh
  JOIN moves m ON m.base_date = sh.base_dt AND m.company_name = 'usxc' AND m.fluctuation_value IS NOT NULL
  WHERE sh.positive_percentage IS NOT NULL
)
SELECT count(*) AS paired_days, {_pearson_cast('positive_percentage', 'fluctuation_value')} AS correlation FROM d"""
)

# Share against the next trading day's composite change.
SENTIMENT_NEXT_DAY_CORRELATION_SQL = (
    "WITH " + EXPORT_LINES_CTE + "," + LABELLED_CTE + f""",
td AS (SELECT base_date, fluctuation_value FROM moves WHERE company_name = 'usxc' AND fluctuation_value IS NOT NULL),
d AS (
  SELECT sh.positive_percentage, (SELECT fluctuation_value FROM td WHERE td.base_date > sh.base_dt ORDER BY td.base_date LIMIT 1) AS fluctuation_value
  FROM share sh
  WHERE sh.positive_percentage IS NOT NULL AND EXISTS (SELECT 1 FROM td WHERE td.base_date > sh.base_dt)
)
SELECT count(*) AS paired_days, {_pearson_cast('positive_percentage', 'fluctuation_value')} AS correlation FROM d"""
)

# Every volatility index against the daily share.
SECTOR_VOLATILITY_SENTIMENT_SQL = (
    "WITH " + LABELLED_CTE + "," + INDEX_CTE + f""",
c AS (SELECT series, date AS base_dt, max(close_price) AS close FROM vt WHERE close_price IS NOT NULL GROUP BY 1, 2),
p AS (SELECT c.series, c.close, sh.positive_percentage FROM c JOIN share sh ON sh.base_dt = c.base_dt WHERE sh.positive_percentage IS NOT NULL)
SELECT series, count(*) AS paired_days, {_pearson_cast('close', 'positive_percentage')} AS correlation FROM p GROUP BY series"""
)


# Weekly forum share, its change on the week before, and the composite's weekly change.
WEEKLY_SENTIMENT_MOMENTUM_SQL = (
    "WITH " + ALL_COMMENTS_CTE + "," + EXPORT_LINES_CTE + """,
r AS (
  SELECT s.forum, date_trunc('week', s.base_dt)::DATE AS week_start,
    CASE WHEN v.mean_score >= 0.5 THEN 'positive' WHEN v.mean_score IS NOT NULL THEN 'negative' END AS label
  FROM clean c JOIN sel s ON s.thread_id = c.thread_id JOIN votes v ON v.comment_id = c.comment_id
),
wk AS (
  SELECT forum, week_start, count(*) AS comments,
    CASE WHEN count(label) > 0 THEN
      CAST((count(*) FILTER (WHERE label = 'positive') * 20000 + count(label)) // (2 * count(label)) AS DECIMAL(20,0)) / 100
    END::DECIMAL(5,2) AS positive_percentage
  FROM r GROUP BY 1, 2
),
cw AS (
  SELECT date_trunc('week', base_date)::DATE AS week_start, arg_max(stock_price::DOUBLE, base_date) AS close
  FROM usd WHERE company_name = 'usxc' AND stock_price IS NOT NULL GROUP BY 1
)
SELECT w.forum, w.week_start, w.comments, w.positive_percentage, p.positive_percentage AS previous_percentage,
  w.positive_percentage - p.positive_percentage AS share_change,
  (c.close / cp.close - 1) * 100 AS composite_change_pct
FROM wk w
LEFT JOIN wk p ON p.forum = w.forum AND p.week_start = w.week_start - 7
LEFT JOIN cw c ON c.week_start = w.week_start
LEFT JOIN cw cp ON cp.week_start = w.week_start - 7"""
)


# Share against the composite change at each trading-day offset from the share day.
SENTIMENT_LEAD_LAG_CORRELATION_SQL = (
    "WITH " + EXPORT_LINES_CTE + "," + LABELLED_CTE + f""",
td AS (
  SELECT base_date, fluctuation_value, row_number() OVER (ORDER BY base_date) AS day_no
  FROM moves WHERE company_name = 'usxc' AND fluctuation_value IS NOT NULL
),
sh AS (
  SELECT s.positive_percentage, (SELECT count(*) FROM td WHERE td.base_date <= s.base_dt) AS anchor
  FROM share s WHERE s.positive_percentage IS NOT NULL
),
p AS (
  SELECT o.offset_days, sh.positive_percentage, td.fluctuation_value
  FROM sh JOIN (SELECT CAST(unnest(range(-5, 6)) AS INTEGER) AS offset_days) o ON TRUE
  JOIN td ON td.day_no = sh.anchor + o.offset_days
)
SELECT offset_days, count(*) AS paired_days, {_pearson_cast('positive_percentage', 'fluctuation_value')} AS correlation
FROM p GROUP BY offset_days"""
)


# Spread of the forums' weekly shares beside the volatility close.
FORUM_SENTIMENT_DISPERSION_SQL = (
    "WITH " + ALL_COMMENTS_CTE + "," + INDEX_CTE + """,
fr AS (
  SELECT s.forum, CAST(date_trunc('week', s.base_dt) AS DATE) AS base_dt,
    CASE WHEN v.mean_score >= 0.5 THEN 'positive' WHEN v.mean_score IS NOT NULL THEN 'negative' END AS label
  FROM clean c JOIN sel s ON s.thread_id = c.thread_id JOIN votes v ON v.comment_id = c.comment_id
),
fs AS (
  SELECT forum, base_dt,
    CASE WHEN count(label) > 0 THEN
      CAST((count(*) FILTER (WHERE label = 'positive') * 20000 + count(label)) // (2 * count(label)) AS DECIMAL(20,0)) / 100
    END::DECIMAL(5,2) AS positive_percentage
  FROM fr GROUP BY 1, 2
),
d AS (
  SELECT base_dt, count(*) AS forums, min(positive_percentage) AS min_percentage, max(positive_percentage) AS max_percentage,
    stddev_samp(positive_percentage::DOUBLE) AS share_stddev
  FROM fs WHERE positive_percentage IS NOT NULL GROUP BY 1
),
v AS (SELECT CAST(date_trunc('week', date) AS DATE) AS base_dt, max(close_price) AS vix_closing_price FROM vt WHERE series = 'VOLX' AND close_price IS NOT NULL GROUP BY 1)
SELECT d.base_dt, d.forums, d.min_percentage, d.max_percentage, d.share_stddev, v.vix_closing_price
FROM d LEFT JOIN v ON v.base_dt = d.base_dt"""
)
