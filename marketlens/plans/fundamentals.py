"""Statement jobs: payload flattening and quarantine, the completeness gate,
typed line items, financial ratios, statement history and coverage audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import fundamentals as fu
from marketlens.sources import read_table
from marketlens.sources.sinks import write_csv


# Columns of the ratio table, as stored.
RATIO_COLUMNS = ("company_name", "base_dt", *fu.RATIOS, *fu.LINE_ITEMS)


def parsed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fu.parse_payloads(read_table(spark, tables_dir, "statement_payloads"))


def statement_payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per quarterly report of each usable payload, fields kept as text."""
    return fu.flatten_reports(parsed_payloads(spark, tables_dir))


def statement_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads without usable quarterly reports, with reason and provider message."""
    return fu.quarantine_payloads(parsed_payloads(spark, tables_dir))


def statement_completeness_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: complete when all three statement kinds have a usable payload."""
    return fu.completeness(parsed_payloads(spark, tables_dir))


def statement_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed line items per complete company and fiscal quarter."""
    return fu.line_items(parsed_payloads(spark, tables_dir))


def financial_ratio_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight financial ratios and ten line items per company and fiscal quarter."""
    return fu.financial_ratios(statement_line_items(spark, tables_dir))


def write_financial_ratios(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Build the ratio table, save it as CSV, and return the companies the gate skipped."""
    parsed = parsed_payloads(spark, tables_dir)
    write_csv(fu.financial_ratios(fu.line_items(parsed)), f"{out_dir.rstrip('/')}/ratios")
    return fu.completeness(parsed).filter(~F.col("complete"))


def asset_turnover_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset turnover against the next newer quarter and against the previous quarter."""
    return fu.asset_turnover_both(statement_line_items(spark, tables_dir))


def latest_company_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's newest quarter of ratios."""
    return fu.latest_per_company(financial_ratio_build(spark, tables_dir), fu.RATIOS)


def statement_quarter_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters, date range and gaps over 100 days per complete company."""
    return fu.quarter_coverage(statement_line_items(spark, tables_dir))


def statement_pairing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters present in only one of the balance-sheet and income reports."""
    return fu.pairing_audit(parsed_payloads(spark, tables_dir))


def statement_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement history after merging every usable payload into an empty history."""
    reports = fu.history_reports(statement_payload_flatten(spark, tables_dir))
    merged = fu.merge_statement_history(reports.limit(0), reports)
    return merged.select("company_name", "kind", "fiscal_date", "payload_id", "fetched_at", "fields")


def statement_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters listed again by a later fetch, with the number and names of changed fields."""
    return fu.revisions(statement_payload_flatten(spark, tables_dir))


# ----------------------------------------------------------------- oracle SQL


def amount_sql(key: str, fields: str = "fields") -> str:
    """SQL of a statement amount as a number; text that is none gives NULL."""
    v = f"trim({fields}['{key}'])"
    return (
        f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({v} AS DOUBLE) END"
    )


PAYLOADS_CTE = """
p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM statement_payloads
),
pu AS (
  SELECT *, obj IS NOT NULL AND coalesce(json_type(obj, '$.quarterlyReports') = 'ARRAY', false) AS usable FROM p
),
u AS (SELECT *, json_extract(obj, '$.quarterlyReports') AS qr FROM pu WHERE usable),
reports AS (
  SELECT payload_id, company_name, kind, fetched_at, CAST(i AS INTEGER) AS report_no,
    CAST(json_extract(qr, '$[' || i || ']') AS MAP(VARCHAR, VARCHAR)) AS fields
  FROM (SELECT *, unnest(range(CAST(json_array_length(qr) AS BIGINT))) AS i FROM u)
),
gate AS (
  SELECT company_name,
    bool_or(kind = 'BALANCE_SHEET' AND usable) AS has_b,
    bool_or(kind = 'INCOME_STATEMENT' AND usable) AS has_i,
    bool_or(kind = 'CASH_FLOW' AND usable) AS has_c
  FROM pu GROUP BY 1
),
chosen AS (
  SELECT company_name, kind, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id FROM u GROUP BY 1, 2
),
dated AS (
  SELECT r.company_name, r.kind, try_strptime(r.fields['fiscalDateEnding'], '%Y-%m-%d')::DATE AS base_dt, r.report_no, r.fields
  FROM reports r JOIN chosen c ON r.payload_id = c.payload_id
  WHERE r.company_name IN (SELECT company_name FROM gate WHERE has_b AND has_i AND has_c)
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name, kind, base_dt ORDER BY report_no) AS rn
    FROM dated WHERE base_dt IS NOT NULL
  ) WHERE rn = 1
),
bal AS (
  SELECT company_name, base_dt,
""" + ",\n".join(f"    {amount_sql(k)} AS {c}" for c, k in fu.BALANCE_ITEMS) + """
  FROM firsts WHERE kind = 'BALANCE_SHEET'
),
inc AS (
  SELECT company_name, base_dt,
""" + ",\n".join(f"    {amount_sql(k)} AS {c}" for c, k in fu.INCOME_ITEMS) + """
  FROM firsts WHERE kind = 'INCOME_STATEMENT'
),
items AS (
  SELECT b.company_name, b.base_dt, """ + ", ".join(fu.LINE_ITEMS) + """
  FROM bal b LEFT JOIN inc i ON b.company_name = i.company_name AND b.base_dt = i.base_dt
),
ratios AS (
  SELECT company_name, base_dt,
    CASE WHEN tot_ast <> 0 THEN tot_lblts / tot_ast END AS debt_rt,
    CASE WHEN tot_crrt_lblts <> 0 THEN tot_crrt_ast / tot_crrt_lblts END AS crrt_rt,
    CASE WHEN tot_crrt_lblts <> 0 THEN (tot_crrt_ast - inv_stock) / tot_crrt_lblts END AS smpl_crrt_rt,
    CASE WHEN tot_ast <> 0 THEN tot_cptl / tot_ast END AS cptl_rt,
    CASE WHEN tot_ast <> 0 THEN rtnd_ernng / tot_ast END AS tot_ast_rtnd_ernng_rt,
    CASE WHEN intrs_expns <> 0 THEN oprtn_prft / intrs_expns END AS intrs_cvrg_rt,
    CASE WHEN (tot_ast + lead(tot_ast) OVER w) / 2 <> 0 THEN tot_revenue / ((tot_ast + lead(tot_ast) OVER w) / 2) END AS ast_trn_rt,
    CASE WHEN tot_crrt_ast - tot_crrt_lblts <> 0 THEN tot_revenue / (tot_crrt_ast - tot_crrt_lblts) END AS opr_ast_trn_rt,
    """ + ", ".join(fu.LINE_ITEMS) + """
  FROM items WINDOW w AS (PARTITION BY company_name ORDER BY base_dt)
)
"""

# Flattened reports of usable payloads.
STATEMENT_PAYLOAD_FLATTEN_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT payload_id, company_name, kind, fetched_at, report_no, fields['fiscalDateEnding'] AS fiscal_date_ending, fields
FROM reports"""
)

# Unusable payloads.
STATEMENT_PAYLOAD_QUARANTINE_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT payload_id, company_name, kind,
  CASE WHEN obj IS NULL THEN 'malformed_json' ELSE 'no_quarterly_reports' END AS reason,
  CASE WHEN obj IS NOT NULL THEN coalesce(obj ->> '$.Note', obj ->> '$.Information', obj ->> '$."Error Message"') END AS message
FROM pu WHERE NOT usable"""
)

# Completeness per company.
STATEMENT_COMPLETENESS_GATE_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT company_name, has_b AND has_i AND has_c AS complete,
  list_filter([CASE WHEN NOT has_b THEN 'BALANCE_SHEET' END, CASE WHEN NOT has_i THEN 'INCOME_STATEMENT' END,
               CASE WHEN NOT has_c THEN 'CASH_FLOW' END], lambda x: x IS NOT NULL) AS missing_kinds
FROM gate"""
)

# Typed line items.
STATEMENT_LINE_ITEMS_SQL = "WITH " + PAYLOADS_CTE + "SELECT * FROM items"

# Ratios and line items.
FINANCIAL_RATIO_BUILD_SQL = "WITH " + PAYLOADS_CTE + "SELECT * FROM ratios"

# Newest quarter per company.
LATEST_COMPANY_RATIOS_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT company_name, base_dt, """ + ", ".join(fu.RATIOS) + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY base_dt DESC) AS rn FROM ratios
) WHERE rn = 1"""
)

# Turnover with next and previous quarter.
ASSET_TURNOVER_TEXTBOOK_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT company_name, base_dt,
  CASE WHEN (tot_ast + lead(tot_ast) OVER w) / 2 <> 0 THEN tot_revenue / ((tot_ast + lead(tot_ast) OVER w) / 2) END AS ast_trn_rt,
  CASE WHEN (tot_ast + lag(tot_ast) OVER w) / 2 <> 0 THEN tot_revenue / ((tot_ast + lag(tot_ast) OVER w) / 2) END AS ast_trn_prev_rt
FROM items WINDOW w AS (PARTITION BY company_name ORDER BY base_dt)"""
)

# Quarter coverage.
STATEMENT_QUARTER_COVERAGE_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT company_name, count(*) AS quarters, min(base_dt) AS first_dt, max(base_dt) AS last_dt,
  count(*) FILTER (WHERE gap > 100) AS gaps
FROM (SELECT company_name, base_dt, base_dt - lag(base_dt) OVER (PARTITION BY company_name ORDER BY base_dt) AS gap FROM items)
GROUP BY 1"""
)

# Quarters in only one of the two statements.
STATEMENT_PAIRING_AUDIT_SQL = (
    "WITH " + PAYLOADS_CTE + """,
b AS (SELECT DISTINCT company_name, base_dt FROM firsts WHERE kind = 'BALANCE_SHEET'),
i AS (SELECT DISTINCT company_name, base_dt FROM firsts WHERE kind = 'INCOME_STATEMENT')
SELECT coalesce(b.company_name, i.company_name) AS company_name, coalesce(b.base_dt, i.base_dt) AS fiscal_date,
  CASE WHEN i.base_dt IS NULL THEN 'balance_only' ELSE 'income_only' END AS side
FROM b FULL OUTER JOIN i ON b.company_name = i.company_name AND b.base_dt = i.base_dt
WHERE b.base_dt IS NULL OR i.base_dt IS NULL"""
)

# Statement history after merging all payloads.
STATEMENT_HISTORY_UPSERT_SQL = (
    "WITH " + PAYLOADS_CTE + """
SELECT company_name, kind, fiscal_date, payload_id, fetched_at, fields FROM (
  SELECT *, try_strptime(fields['fiscalDateEnding'], '%Y-%m-%d')::DATE AS fiscal_date,
    row_number() OVER (PARTITION BY company_name, kind, try_strptime(fields['fiscalDateEnding'], '%Y-%m-%d')::DATE
                       ORDER BY fetched_at DESC, payload_id DESC, report_no) AS rn
  FROM reports
) WHERE rn = 1 AND fiscal_date IS NOT NULL"""
)
