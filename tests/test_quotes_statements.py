"""Quote and statement rules on hand-built rows, including the dirty cases."""

import datetime as dt
import json
import math


from marketlens.operators import fundamentals as fu
from marketlens.operators import quotes as q

LINE_SCHEMA = "file_name string, line_no int, date_text string, close_text string, open_text string, high_text string, low_text string, volume_text string, change_text string"
RATE_SCHEMA = "symbol string, currency string, usd_per_unit double"


def _line(f, n, d, c, o="1.00", ch="0.00%", vol="1.00M"):
    return (f, n, d, c, o, o, o, vol, ch)


def test_usd_prices_pick_lines_and_convert(spark):
    lines = spark.createDataFrame(
        [
            _line("KOSPI.csv", 1, "2023- 12- 28", "2,655.28"),
            _line("kospi.csv", 1, "2023- 12- 28", "2,600.00"),  # same line number, larger close loses... smaller wins
            _line("KOSPI.csv", 2, "2023- 12- 28", "1.00"),      # later listing of the same date loses
            _line("NASDAQ.csv", 1, "2023-12-28", "15,011.35"),
            _line("NASDAQ.csv", 2, "2023- 12- 27", "-"),          # unparseable close is dropped
            _line("SZI.csv", 1, "2023- 12- 28", "2,974.93"),
        ],
        LINE_SCHEMA,
    )
    rates = spark.createDataFrame([("kospi", "KRW", 0.00073438), ("KOSPI", "KRW", 0.00073438), ("SZI", "CNY", 0.13845997)], RATE_SCHEMA)
    got = sorted(tuple(r) for r in q.usd_prices(lines, rates).collect())
    assert got == [
        ("kospi", dt.date(2023, 12, 28), round(2600.00 * 0.00073438, 2)),
        ("nasdaq", dt.date(2023, 12, 28), 15011.35),
        ("szi", dt.date(2023, 12, 28), 411.91),
    ]


def test_daily_moves_and_intraday(spark):
    lines = spark.createDataFrame(
        [_line("NVIDIA.csv", 1, "2024- 01- 02", "22.9", "23.09", "0.21%"), _line("NVIDIA.csv", 2, "2024- 01- 01", "10", "0", "0.00%"),
         _line("DISNEY.csv", 1, "2024- 01- 02", "5", "5", "-0.12%")],
        LINE_SCHEMA,
    )
    rates = spark.createDataFrame([], RATE_SCHEMA)
    moves = {(r.company_name, r.base_date): (r.fluctuation_value, r.fluctuation_check) for r in q.daily_moves(lines, rates).collect()}
    assert moves[("nvidia", dt.date(2024, 1, 2))] == (0.21, 1)
    assert moves[("nvidia", dt.date(2024, 1, 1))] == (0.0, 0)
    assert moves[("disney", dt.date(2024, 1, 2))] == (-0.12, -1)
    intra = {(r.symbol, r.base_dt): r.change_percent for r in q.intraday_change(lines).collect()}
    assert intra[("nvidia", dt.date(2024, 1, 2))] == "-0.82%"
    assert intra[("nvidia", dt.date(2024, 1, 1))] is None


def test_contract_checks_and_typed_ids(spark):
    lines = spark.createDataFrame(
        [
            _line("A.csv", 1, "2024- 01- 03", "1,234.5678"),
            _line("A.csv", 2, "2024- 01- 02", "99999999.99"),             # does not fit decimal(10,3)
            _line("A.csv", 3, "2024-13-01", "1.0", ch="1234567890.5%"),   # bad date and long text
            _line("A.csv", 4, "2024- 01- 01", "2.0"),
            _line("UST2Y=X.csv", 1, "2024- 01- 01", "3.878", vol=None),
        ],
        LINE_SCHEMA,
    )
    bad = sorted((r.line_no, r.reason) for r in q.contract_violations(lines).filter("file_name = 'A.csv'").collect())
    assert bad == [(2, "bad_price"), (3, "bad_date"), (3, "long_text")]
    typed = sorted((r.symbol, r.id, r.base_dt, str(r.closing_price)) for r in q.typed_quotes(lines).collect())
    assert typed == [("a", 1, dt.date(2024, 1, 1), "2.000"), ("a", 2, dt.date(2024, 1, 3), "1234.568"), ("ust2y=x", 1, dt.date(2024, 1, 1), "3.878")]


def test_history_merge_is_order_independent(spark):
    a = [_line("X.csv", 5, "2024- 01- 01", "5"), _line("X.csv", 1, "2024- 01- 02", "7")]
    b = [_line("X.csv", 2, "2024- 01- 01", "6"), _line("X.csv", 9, "2024- 01- 03", "8")]
    A, B = (q.history_rows(spark.createDataFrame(x, LINE_SCHEMA)) for x in (a, b))
    empty = A.limit(0)
    ab = q.merge_price_history(q.merge_price_history(empty, A), B)
    ba = q.merge_price_history(q.merge_price_history(empty, B), A)
    again = q.merge_price_history(ab, B)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(ab) == rows(ba) == rows(again)
    assert {(r.base_dt, r.line_no) for r in ab.collect()} == {(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 3), 9)}


PAYLOAD_SCHEMA = "payload_id long, company_name string, symbol string, kind string, fetched_at timestamp, body string"


def _payload(pid, name, kind, reports, when=dt.datetime(2025, 1, 1)):
    return (pid, name, "SYM", kind, when, json.dumps({"symbol": "SYM", "annualReports": [], "quarterlyReports": reports}))


def test_payload_gate_line_items_and_ratios(spark):
    # Payloads are made up for the test.
    bal = [
        {"fiscalDateEnding": "2024-03-31", "totalAssets": "65728", "totalLiabilities": "22750", "totalCurrentAssets": "100",
         "totalCurrentLiabilities": "0", "totalShareholderEquity": "1.9511E+11", "inventory": "None", "retainedEarnings": "-"},
        {"fiscalDateEnding": "2023-12-31", "totalAssets": "54148", "totalLiabilities": "1", "totalCurrentAssets": "10",
         "totalCurrentLiabilities": "5", "totalShareholderEquity": "1", "inventory": "2", "retainedEarnings": "3"},
        {"fiscalDateEnding": "2023-12-31", "totalAssets": "1"},  # listed twice: the first listing wins
        {"fiscalDateEnding": "not a date", "totalAssets": "7"},
    ]
    inc = [{"fiscalDateEnding": "2023-12-31", "totalRevenue": "18120", "operatingIncome": "-10", "interestExpense": "0"}]
    rows = [
        _payload(1, "Velmo", "BALANCE_SHEET", bal),
        _payload(2, "Velmo", "INCOME_STATEMENT", inc),
        _payload(3, "Velmo", "CASH_FLOW", []),
        _payload(4, "Velmo", "INCOME_STATEMENT", [], when=dt.datetime(2024, 1, 1)),  # older fetch loses
        (5, "Other", "O", "BALANCE_SHEET", dt.datetime(2025, 1, 1), '{"Note": "rate limit"}'),
        (6, "Other", "O", "INCOME_STATEMENT", dt.datetime(2025, 1, 1), '{"quarterlyReports": [{"a": 1'),
    ]
    parsed = fu.parse_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    gate = {r.company_name: (r.complete, list(r.missing_kinds)) for r in fu.completeness(parsed).collect()}
    assert gate == {"Velmo": (True, []), "Other": (False, ["BALANCE_SHEET", "INCOME_STATEMENT", "CASH_FLOW"])}
    quarantine = {r.payload_id: (r.reason, r.message) for r in fu.quarantine_payloads(parsed).collect()}
    assert quarantine == {5: ("no_quarterly_reports", "rate limit"), 6: ("malformed_json", None)}
    ratios = {r.base_dt: r for r in fu.financial_ratios(fu.line_items(parsed)).collect()}
    new, old = ratios[dt.date(2024, 3, 31)], ratios[dt.date(2023, 12, 31)]
    assert abs(new.debt_rt - 0.346123418) < 1e-9
    assert new.crrt_rt is None and new.smpl_crrt_rt is None and new.tot_cptl == 1.9511e11
    assert new.ast_trn_rt is None and new.tot_revenue is None
    assert abs(old.ast_trn_rt - 0.302312389) < 1e-9
    assert old.intrs_cvrg_rt is None and old.tot_ast == 54148.0
    audit = sorted(tuple(r) for r in fu.pairing_audit(parsed).collect())
    assert audit == [("Velmo", dt.date(2024, 3, 31), "balance_only")]


def test_daily_quantiles_within_rank_tolerance(spark, data_root):
    from marketlens.plans.quotes import daily_move_export, daily_move_quantiles

    d = f"{data_root}/sf0.01"
    values = {}
    for r in daily_move_export(spark, d).filter("fluctuation_value IS NOT NULL").collect():
        values.setdefault(r.base_date, []).append(r.fluctuation_value)
    for r in daily_move_quantiles(spark, d).collect():
        vals = sorted(values[r.base_date])
        n = len(vals)
        assert r.n_values == n
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, "estimate is not one of the day's values"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_revision_report_compares_the_two_newest_fetches(spark):
    # Payloads are made up for the test.
    q1 = lambda assets, extra=None: {"fiscalDateEnding": "2024-03-31", "totalAssets": assets, **(extra or {})}
    rows = [
        _payload(1, "Velmo", "BALANCE_SHEET", [q1("10")], when=dt.datetime(2025, 1, 1)),
        _payload(2, "Velmo", "BALANCE_SHEET", [q1("11", {"inventory": "None"})], when=dt.datetime(2025, 1, 5)),
        _payload(3, "Velmo", "BALANCE_SHEET", [q1("12", {"inventory": "None"}), q1("99")], when=dt.datetime(2025, 1, 9)),
        _payload(4, "Velmo", "INCOME_STATEMENT", [q1("1")]),
    ]
    parsed = fu.parse_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    got = [tuple(r) for r in fu.revisions(fu.flatten_reports(parsed)).collect()]
    assert got == [("Velmo", "BALANCE_SHEET", dt.date(2024, 3, 31), 3, 2, 1, ["totalAssets"])]


def test_coerce_statements(spark):
    df = spark.createDataFrame([("2024-03-31", "1.9511E+11", "None"), ("bad", "-", "12")], "fiscalDateEnding string, a string, b string")
    got = [tuple(r) for r in fu.coerce_statements(df).collect()]
    assert got == [(dt.date(2024, 3, 31), 1.9511e11, None), (None, None, 12.0)]
