"""Quarterly statements: payload parsing, completeness gate, line items and ratios.

A landed payload is the provider's JSON text for one company and statement kind.
Usable payloads hold a ``quarterlyReports`` list (newest first) of objects whose
amounts are strings. JSON is parsed inside the JVM with ``from_json``: each
body once into its report list, and only bodies without usable reports a
second time as a map of members, so that error payloads (``{"Note": ...}``)
and truncated text can be told apart and set aside instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import parse_amount, safe_div

KINDS = ("BALANCE_SHEET", "INCOME_STATEMENT", "CASH_FLOW")

# Provider members that carry a message in an error payload, in order of preference.
MESSAGE_KEYS = ("Note", "Information", "Error Message")

# Line items the ratios use: output column and provider key.
BALANCE_ITEMS = (
    ("tot_lblts", "totalLiabilities"),
    ("tot_ast", "totalAssets"),
    ("tot_crrt_ast", "totalCurrentAssets"),
    ("tot_crrt_lblts", "totalCurrentLiabilities"),
    ("tot_cptl", "totalShareholderEquity"),
    ("inv_stock", "inventory"),
    ("rtnd_ernng", "retainedEarnings"),
)
INCOME_ITEMS = (
    ("oprtn_prft", "operatingIncome"),
    ("intrs_expns", "interestExpense"),
    ("tot_revenue", "totalRevenue"),
)
LINE_ITEMS = tuple(c for c, _ in BALANCE_ITEMS + INCOME_ITEMS)
RATIOS = (
    "debt_rt",
    "crrt_rt",
    "smpl_crrt_rt",
    "cptl_rt",
    "tot_ast_rtnd_ernng_rt",
    "intrs_cvrg_rt",
    "ast_trn_rt",
    "opr_ast_trn_rt",
)

REPORTS_TYPE = "array<map<string,string>>"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``reports``, ``usable`` and ``top`` (the body's members as text).

    Each body is parsed once into the report list, which is NULL unless the body is
    one JSON object whose ``quarterlyReports`` is a list. The body is read as a member
    of an outer object that has another member behind it, since the parser would
    otherwise stop at the object's end and overlook text after it. Only bodies without
    usable reports are parsed again: lists that hold something else than objects
    element by element, and the rest as a map of members, to tell a provider message
    from malformed JSON; ``top`` is NULL when the body is not one JSON object.
    """
    with_reports = payloads.withColumn("reports", _whole_object("body", f"struct<quarterlyReports: {REPORTS_TYPE}>")["quarterlyReports"])
    elements = F.when(F.col("reports").isNull(), _whole_object("body", "struct<quarterlyReports: array<string>>")["quarterlyReports"])
    mixed = F.transform(elements, lambda e: F.from_json(e, "map<string,string>"))
    with_reports = with_reports.withColumn("reports", F.coalesce("reports", mixed)).withColumn("usable", F.col("reports").isNotNull())
    return with_reports.withColumn("top", F.when(~F.col("usable"), _whole_object("body", "map<string,string>")))


def _whole_object(text: str, kind: str) -> Column:
    """``text`` parsed as one JSON object of type ``kind``; NULL if anything else stands in it."""
    outer = F.from_json(F.concat(F.lit('{"object":'), F.col(text), F.lit(',"end":true}')), f"struct<object: {kind}, end: boolean>")
    return F.when(outer["end"] & F.ltrim(F.translate(F.col(text), "\n\r\t", "   ")).startswith("{"), outer["object"])


def flatten_reports(parsed: DataFrame) -> DataFrame:
    """One row per quarterly report of a usable payload, every field kept as text."""
    return parsed.filter("usable").select(
        "payload_id",
        "company_name",
        "kind",
        "fetched_at",
        F.posexplode("reports").alias("report_no", "fields"),
    ).select(
        "payload_id",
        "company_name",
        "kind",
        "fetched_at",
        F.col("report_no").cast("int").alias("report_no"),
        F.col("fields")["fiscalDateEnding"].alias("fiscal_date_ending"),
        "fields",
    )


def quarantine_payloads(parsed: DataFrame) -> DataFrame:
    """Unusable payloads with the reason and the provider's message."""
    message = F.coalesce(*[F.col("top")[k] for k in MESSAGE_KEYS])
    return parsed.filter(~F.col("usable")).select(
        "payload_id",
        "company_name",
        "kind",
        F.when(F.col("top").isNull(), F.lit("malformed_json")).otherwise(F.lit("no_quarterly_reports")).alias("reason"),
        F.when(F.col("top").isNotNull(), message).alias("message"),
    )


def completeness(parsed: DataFrame) -> DataFrame:
    """Per company: whether all three statement kinds have a usable payload, and which lack one."""
    flags = [F.max(F.when((F.col("kind") == k) & F.col("usable"), F.lit(1)).otherwise(F.lit(0))).alias(f"_has{i}") for i, k in enumerate(KINDS)]
    per = parsed.groupBy("company_name").agg(*flags)
    missing = F.filter(
        F.array(*[F.when(F.col(f"_has{i}") == 0, F.lit(k)) for i, k in enumerate(KINDS)]), lambda x: x.isNotNull()
    )
    return per.select("company_name", (F.size(missing) == 0).alias("complete"), missing.alias("missing_kinds"))


def latest_usable_payloads(parsed: DataFrame) -> DataFrame:
    """Per company and kind, the usable payload with the latest fetch (ties: largest id)."""
    best = F.max(F.struct("fetched_at", "payload_id")).alias("_b")
    return parsed.filter("usable").groupBy("company_name", "kind").agg(best).select(
        "company_name", "kind", F.col("_b.payload_id").alias("payload_id")
    )


def complete_companies(parsed: DataFrame) -> DataFrame:
    return completeness(parsed).filter("complete").select("company_name")


def chosen_reports(parsed: DataFrame, kinds=("BALANCE_SHEET", "INCOME_STATEMENT")) -> DataFrame:
    """Reports of each complete company's latest usable payload per kind, in one pass.

    One aggregation per company keeps the reports of the latest fetch of each wanted
    kind (ties: largest id) and only a flag for the others. It runs before the shuffle
    too, so older fetches never travel.
    Returns company_name, kind, report_no, base_dt (readable dates only), fields.
    """
    fetch = F.struct("fetched_at", "payload_id")
    of_kind = lambda k: (F.col("kind") == k) & F.col("usable")
    latest = [F.max_by("reports", F.when(of_kind(k), fetch)).alias(k) for k in kinds]
    flags = [F.max(of_kind(k)).alias(f"_has_{k}") for k in KINDS]
    companies = parsed.groupBy("company_name").agg(*latest, *flags)
    for k in KINDS:
        companies = companies.filter(f"_has_{k}")
    return (
        companies.select("company_name", F.explode(F.concat(*[_listed(k) for k in kinds])).alias("_r"))
        .select("company_name", "_r.*")
        .withColumn("base_dt", F.try_to_date(F.col("fields")["fiscalDateEnding"], "yyyy-MM-dd"))
        .filter(F.col("base_dt").isNotNull())
    )


def _listed(kind: str) -> Column:
    """The reports in the column ``kind``, with their kind and place; none where it is NULL."""
    reports = F.coalesce(F.col(kind), F.array().cast(REPORTS_TYPE))
    return F.transform(reports, lambda fields, i: F.struct(F.lit(kind).alias("kind"), i.alias("report_no"), fields.alias("fields")))


def _first_listing(kind: str) -> F.Column:
    """Fields of the first listing of a quarter in the chosen payload of ``kind``."""
    return F.min_by(F.when(F.col("kind") == kind, F.col("fields")), F.when(F.col("kind") == kind, F.col("report_no")))


def paired_quarters(parsed: DataFrame) -> DataFrame:
    """Per complete company and fiscal date: the balance-sheet and income report fields
    (NULL when that statement does not list the quarter). One aggregation, no join."""
    reports = chosen_reports(parsed)
    return reports.groupBy("company_name", "base_dt").agg(
        _first_listing("BALANCE_SHEET").alias("balance"),
        _first_listing("INCOME_STATEMENT").alias("income"),
    )


def line_items(parsed: DataFrame) -> DataFrame:
    """One typed row per complete company and balance-sheet quarter with ten line items.

    Income items come from the income report of the same fiscal date, else NULL.
    """
    pairs = paired_quarters(parsed).filter(F.col("balance").isNotNull())
    return pairs.select(
        "company_name",
        "base_dt",
        *[parse_amount(F.col("balance")[key]).alias(c) for c, key in BALANCE_ITEMS],
        *[parse_amount(F.col("income")[key]).alias(c) for c, key in INCOME_ITEMS],
    )


def valuation_quarters(parsed: DataFrame) -> DataFrame:
    """Equity, shares and earnings per company and balance-sheet quarter reported in US dollars.

    Quarters and amounts are chosen and read as in ``line_items``.
    """
    pairs = paired_quarters(parsed).filter(F.col("balance").isNotNull())
    in_dollars = F.coalesce(F.col("balance")["reportedCurrency"], F.lit("USD")) == "USD"
    return pairs.filter(in_dollars).select(
        "company_name",
        "base_dt",
        parse_amount(F.col("balance")["totalShareholderEquity"]).alias("tot_cptl"),
        parse_amount(F.col("balance")["commonStockSharesOutstanding"]).alias("shares"),
        parse_amount(F.col("income")["netIncome"]).alias("earnings"),
    )


def adjacent_average(col: str, by: str, order: str, neighbour: str = "next") -> F.Column:
    """Mean of ``col`` and the adjacent row's ``col`` within ``by`` ordered by ``order``.

    ``neighbour='next'`` uses the next newer row (NULL on each group's newest
    row); ``'previous'`` the next older one, the textbook form. The window is
    per group, whose rows are bounded by the number of quarters reported.
    """
    w = Window.partitionBy(by).orderBy(order)
    if neighbour == "next":
        other = F.lead(col).over(w)
    elif neighbour == "previous":
        other = F.lag(col).over(w)
    else:
        raise ValueError(f"unknown neighbour {neighbour!r}")
    return (F.col(col) + other) / 2


def balance_sheet_ratios() -> list[F.Column]:
    """Debt, current, quick (current less inventory), capital and retained-earnings ratios."""
    return [
        safe_div("tot_lblts", "tot_ast").alias("debt_rt"),
        safe_div("tot_crrt_ast", "tot_crrt_lblts").alias("crrt_rt"),
        safe_div(F.col("tot_crrt_ast") - F.col("inv_stock"), F.col("tot_crrt_lblts")).alias("smpl_crrt_rt"),
        safe_div("tot_cptl", "tot_ast").alias("cptl_rt"),
        safe_div("rtnd_ernng", "tot_ast").alias("tot_ast_rtnd_ernng_rt"),
    ]


def interest_coverage() -> F.Column:
    """Operating income over interest expense; signs are kept."""
    return safe_div("oprtn_prft", "intrs_expns").alias("intrs_cvrg_rt")


def turnover_ratios(neighbour: str = "next") -> list[F.Column]:
    """Revenue over average assets (with the adjacent quarter) and over working capital."""
    avg_assets = adjacent_average("tot_ast", "company_name", "base_dt", neighbour)
    return [
        safe_div(F.col("tot_revenue"), avg_assets).alias("ast_trn_rt"),
        safe_div(F.col("tot_revenue"), F.col("tot_crrt_ast") - F.col("tot_crrt_lblts")).alias("opr_ast_trn_rt"),
    ]


def financial_ratios(items: DataFrame, neighbour: str = "next") -> DataFrame:
    """Eight ratios per company quarter, then the ten line items.

    Asset turnover averages this quarter's assets with the next newer quarter's
    by default (NULL on each company's newest quarter). Any NULL operand or zero
    denominator gives NULL.
    """
    return items.select(
        "company_name",
        "base_dt",
        *balance_sheet_ratios(),
        interest_coverage(),
        *turnover_ratios(neighbour),
        *LINE_ITEMS,
    )


def asset_turnover_both(items: DataFrame) -> DataFrame:
    """Asset turnover with the next newer quarter and with the previous (textbook) quarter."""
    nxt = turnover_ratios("next")[0]
    prev = safe_div(F.col("tot_revenue"), adjacent_average("tot_ast", "company_name", "base_dt", "previous"))
    return items.select("company_name", "base_dt", nxt, prev.alias("ast_trn_prev_rt"))


def coerce_statements(df: DataFrame, date_col: str = "fiscalDateEnding") -> DataFrame:
    """Parse the fiscal date (yyyy-MM-dd) and make every other column numeric.

    Text that is not a number ('None', '-', junk) becomes NULL; scientific
    notation is read.
    """
    return df.select(
        *[
            F.try_to_date(F.col(c), "yyyy-MM-dd").alias(c) if c == date_col else parse_amount(F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def latest_per_company(ratios: DataFrame, columns) -> DataFrame:
    """Each company's newest quarter (largest base_dt) with the given columns."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("base_dt")).alias("_l")
    return ratios.groupBy("company_name").agg(F.max("base_dt").alias("base_dt"), best).select(
        "company_name", "base_dt", *[F.col(f"_l.{c}").alias(c) for c in columns]
    )


def quarter_coverage(items: DataFrame, gap_days: int = 100) -> DataFrame:
    """Per company: quarters, first and last date, and gaps over ``gap_days`` between consecutive rows."""
    prev = F.lag("base_dt").over(Window.partitionBy("company_name").orderBy("base_dt"))
    marked = items.select("company_name", "base_dt", (F.datediff("base_dt", prev) > gap_days).alias("_gap"))
    return marked.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.min("base_dt").alias("first_dt"),
        F.max("base_dt").alias("last_dt"),
        F.count_if(F.coalesce(F.col("_gap"), F.lit(False))).alias("gaps"),
    )


def pairing_audit(parsed: DataFrame) -> DataFrame:
    """Quarters found in only one of a company's balance-sheet and income reports."""
    pairs = paired_quarters(parsed).filter(F.col("balance").isNull() | F.col("income").isNull())
    return pairs.select(
        "company_name",
        F.col("base_dt").alias("fiscal_date"),
        F.when(F.col("income").isNull(), F.lit("balance_only")).otherwise(F.lit("income_only")).alias("side"),
    )


def history_reports(reports: DataFrame) -> DataFrame:
    """Flattened reports keyed for the statement history (readable fiscal dates only)."""
    return reports.withColumn("fiscal_date", F.try_to_date("fiscal_date_ending", "yyyy-MM-dd")).filter(
        F.col("fiscal_date").isNotNull()
    ).select("company_name", "kind", "fiscal_date", "payload_id", "fetched_at", "report_no", "fields")


def merge_statement_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge reports into the history keyed by company, kind and fiscal date.

    The latest fetch wins (ties: largest payload id); within one payload the
    first listing wins. The rule is a maximum over a total order, so merges are
    order-independent and replaying a batch changes nothing. Quarters missing
    from a newer payload keep their older values.
    """
    both = history.unionByName(incoming)
    rank = F.struct("fetched_at", "payload_id", (-F.col("report_no")).alias("_r"))
    win = F.max_by(F.struct("payload_id", "fetched_at", "report_no", "fields"), rank).alias("_w")
    return both.groupBy("company_name", "kind", "fiscal_date").agg(win).select(
        "company_name", "kind", "fiscal_date", "_w.payload_id", "_w.fetched_at", "_w.report_no", "_w.fields"
    )


def revisions(reports: DataFrame) -> DataFrame:
    """Quarters that a later fetch listed again, with the fields it changed.

    For each company, kind and fiscal date listed by two or more payloads, the
    newest listing (latest fetch, ties: largest payload id; first listing
    within a payload) is compared with the one before it. Groups hold one row
    per fetch of that quarter, so the top-two window stays small.
    """
    firsts = history_reports(reports).groupBy("company_name", "kind", "fiscal_date", "payload_id", "fetched_at").agg(
        F.min_by("fields", "report_no").alias("fields")
    )
    order = [F.col("fetched_at").desc(), F.col("payload_id").desc()]
    w = Window.partitionBy("company_name", "kind", "fiscal_date").orderBy(*order)
    top = firsts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    pair = top.groupBy("company_name", "kind", "fiscal_date").agg(
        F.max(F.when(F.col("_r") == 1, F.col("payload_id"))).alias("payload_id"),
        F.max(F.when(F.col("_r") == 2, F.col("payload_id"))).alias("previous_payload_id"),
        F.first(F.when(F.col("_r") == 1, F.col("fields")), ignorenulls=True).alias("_new"),
        F.first(F.when(F.col("_r") == 2, F.col("fields")), ignorenulls=True).alias("_old"),
    ).filter(F.col("previous_payload_id").isNotNull())
    keys = F.array_sort(F.array_union(F.map_keys("_new"), F.map_keys("_old")))
    changed = F.filter(keys, lambda k: ~F.try_element_at("_new", k).eqNullSafe(F.try_element_at("_old", k)))
    return pair.select(
        "company_name",
        "kind",
        "fiscal_date",
        "payload_id",
        "previous_payload_id",
        F.size(changed).alias("changed_fields"),
        changed.alias("changed_keys"),
    )
