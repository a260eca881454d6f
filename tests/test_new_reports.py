"""Worked examples for forecasts, outcomes, closing, stock value and audits, and their reference SQL. All rows are made up for the tests."""

import datetime as dt

import pytest

from consigna.operators.periods import period_calendar
from consigna.plans import accrual, audits, billing, feeds, forecast, replenish, stock_value
from consigna.session import fresh_folder
from consigna.sources import feeds as loads
from tests.builders import frame
from tests.conftest import assert_frames_match, to_pandas


def test_later_ledger_rows_change_no_earlier_day(spark):
    stock = frame(spark, "stock_snapshots", [dict(last_change_date=d, extract_date=d, barcode=b, nm_id=1, quantity_full=q)
                                             for d, b, q in [("2022-01-03", "b1", 2), ("2022-01-10", "b1", 3), ("2022-01-10", "none", 4)]])
    barcodes = frame(spark, "item_barcodes", [dict(barcode="b1", parent="i1")])

    def value(*costs):
        ledger = [dict(name=str(i), item_code="i1", warehouse="w", company="c", creation=t, modified=t, valuation_rate=r) for i, (t, r) in enumerate(costs)]
        rows = stock_value.stock_value_history(stock, barcodes, frame(spark, "valuation_ledger", ledger), "w", "c").collect()
        return sorted((r.last_change_date.day, r.units, r.stock_value, r.uncosted_units) for r in rows)

    first = ("2022-01-03T00:00:00", 5)
    assert value(first) == [(3, 2, 0.0, 2), (10, 7, 15.0, 4)]
    assert value(first, ("2022-01-10T00:00:00", 9)) == value(first)


def test_late_reversals_and_sales_without_order(spark):
    orders = frame(spark, "order_feed", [dict(odid=i, is_cancel=i == 3, last_change_date_and_time="2022-01-01", date="2022-01-01") for i in (1, 2, 3, 4)])

    def sale(sale_id, odid, day, pay, storno=0):
        return dict(sale_id=sale_id, odid=odid, date="2022-01-02", last_change_date_and_time=f"2022-01-{day:02}", for_pay=pay, is_storno=storno)

    sales = frame(spark, "sale_feed", [sale("S1", 1, 2, 10), sale("S2", 2, 2, 10), sale("R2", 2, 5, -10), sale("S4", 4, 2, 10), sale("S4", 4, 20, 10, 1), sale("S9", 9, 2, 7)])
    rows = feeds.order_outcomes(orders, sales).collect()
    assert sorted((r.odid, r.outcome, r.payout) for r in rows) == [(1, "sold", 10), (2, "returned", 0), (3, "cancelled", 0), (4, "open", 0), (9, "sold", 7)]


def test_forecast_ignores_later_sales_and_beats_the_baseline(spark, root):
    lines = loads.read_landed(spark, f"{root}/settlement_lines.parquet", loads.SETTLEMENT_LINES)
    full = to_pandas(forecast.demand_forecast(lines, "2023-10-02"))
    cut = to_pandas(forecast.demand_forecast(lines.filter("sale_dt < '2023-10-02'"), "2023-10-02"))
    key = ["barcode", "week_start"]
    assert_frames_match(full[[*key, "forecast_units"]], cut[[*key, "forecast_units"]], key)
    error = {c: ((full[c] - full.actual_units) ** 2).sum() for c in ("forecast_units", "baseline_units")}
    assert error["forecast_units"] <= error["baseline_units"] and full.forecast_units.min() >= 0


def test_merge_rewrites_only_days_that_change(spark):
    def sales(*rows):
        return frame(spark, "sale_feed", [dict(sale_id=i, last_change_date=d, last_change_date_and_time=d, is_storno=0) for i, d in rows])

    store = fresh_folder(spark, "t")
    loads.merge_sales(sales(("S1", "2022-01-01"), ("S2", "2022-01-02"), ("S3", "2022-01-02")), store)
    late = sales(("S1", "2022-01-03"), ("S2", "2022-01-01"))
    assert sorted((r[0].day, r[1], r[2]) for r in loads.merge_sales(late, store).collect()) == [(1, 1, 0), (3, 0, 1)]
    assert loads.merge_sales(late, store).isEmpty()


def test_calendar_of_no_days_is_empty(spark):
    assert period_calendar(spark.createDataFrame([], "d timestamp_ntz"), "d").collect() == []
    one = period_calendar(spark.createDataFrame([(dt.date(2021, 1, 2),)], "d date"), "d").collect()
    assert sorted(r.label for r in one) == ["2021", "Jan 2021", "Quarter 1 2021", "Week 53 2020"]


def test_scarce_goods_go_to_the_emptiest_warehouse_first(spark):
    sales = frame(spark, "sale_feed", [dict(sale_id=f"S{w}", barcode="b", date="2023-12-05", last_change_date_and_time="2023-12-05", is_storno=0,
                                            quantity=30, warehouse_name=w) for w in ("a", "b", "c", None)])
    stocks = frame(spark, "stock_snapshots", [dict(barcode="b", warehouse_name=w, last_change_date="2023-12-01", extract_date="2023-12-01", quantity=q)
                                              for w, q in [("a", 20), ("c", 44), ("d", 5)]])
    barcodes = frame(spark, "item_barcodes", [dict(barcode="b", parent=p) for p in ("i2", "i1")])

    def ship(*moves):
        ledger = frame(spark, "valuation_ledger", [dict(item_code="i1", warehouse="w", company="c", is_cancelled=gone, actual_qty=q) for q, gone in moves])
        rows = replenish.shipment_plan(sales, stocks, barcodes, ledger, "2023-12-02", "2024-01-01", 44, "w", "c").collect()
        return sorted((r.item_code, r.warehouse_name, r.need_qty, r.ship_qty) for r in rows)

    assert ship((50.5, False), (None, False), (100, True)) == [("i1", "a", 24, 6), ("i1", "b", 44, 44)]
    assert ship((-3, False)) == ship() == [("i1", "a", 24, 0), ("i1", "b", 44, 0)]


def test_accrual_learns_only_from_what_was_settled_by_then(spark, root):
    lines = loads.read_landed(spark, f"{root}/settlement_lines.parquet", loads.SETTLEMENT_LINES)
    full = to_pandas(accrual.payout_accrual(lines, "2022-01-01", "2023-12-31"))
    error = {c: ((full[c] - full.final_payout) ** 2).sum() for c in ("estimated_payout", "settled_payout")}
    assert len(full) == 24 and error["estimated_payout"] <= error["settled_payout"] / 2
    cut = to_pandas(accrual.payout_accrual(lines.filter("rr_dt <= '2022-06-30'"), "2022-01-01", "2023-12-31"))
    early = [c[c.month <= dt.date(2022, 6, 1)][["month", "settled_payout", "estimated_payout"]] for c in (full, cut)]
    assert len(early[0]) == 6
    assert_frames_match(*early, "month")


def test_accrual_by_hand(spark):
    def line(i, sold, settled, pay):
        return dict(rrd_id=i, supplier_oper_name="Продажа", sale_dt=sold, rr_dt=settled, for_pay=pay)

    rows = [line(1, "2022-01-31T23:00:00", "2022-01-31", 80), line(2, "2022-01-31", "2022-02-01", 20), line(2, "2022-01-31", "2022-02-01", 20),
            line(3, "2022-02-10", "2022-02-11", 40), line(4, "2022-02-28", "2022-04-02", 60)]
    got = accrual.payout_accrual(frame(spark, "settlement_lines", rows), "2022-01-01", "2022-03-31").orderBy("month").collect()
    assert [(r.month.month, r.settled_payout, round(r.estimated_payout, 6), r.final_payout) for r in got] == [(1, 80, 80, 100), (2, 40, 50, 100), (3, 0, 0, 0)]


def test_billing_books_each_line_once_and_again_the_same(spark):
    headers = frame(spark, "trade_headers", [dict(name=n, doc_type="Commission Agent Report", docstatus=s, conversion_rate=2, project=p, company="c")
                                             for n, s, p in [("s1", 1, "p"), ("s2", 1, None), ("draft", 0, "p")]])
    lines = frame(spark, "trade_lines", [dict(name=f"{s}{i}", parent=s, item_code=i, qty=1, rate=10, amount=10, base_amount=20, award=a)
                                         for s in ("s1", "s2", "draft") for i, a in [("own", 1), ("group", None), ("none", 3), ("gone", 4)]])
    items = frame(spark, "catalog_items", [dict(item_code=i, item_group=g) for i, g in [("own", "g"), ("group", "g"), ("none", "h")]])

    def register(key, *rows):
        return spark.createDataFrame(rows, f"{key} string, cost_center string")

    registers = [register("item_code", ("own", "A"), ("none", "")), register("item_group", ("g", "B"), ("g", "B"), ("h", None)), register("project", ("p", "P"))]
    folder = fresh_folder(spark, "t")
    for _ in range(2):
        rows = billing.bill_statements(headers, lines, items, *registers, folder).collect()
        assert {(r.statement, r.cost_center): (r.line_count, r.amount, r.base_amount, r.award) for r in rows} == {
            ("s1", "A"): (1, 10, 20, 1), ("s1", "B"): (1, 10, 20, 0), ("s1", "P"): (2, 20, 40, 7),
            ("s2", "A"): (1, 10, 20, 1), ("s2", "B"): (1, 10, 20, 0), ("s2", None): (2, 20, 40, 7)}
        assert sorted((r.statement, r.line_count, r.amount) for r in spark.read.parquet(f"{folder}/invoices").collect()) == [("s1", 4, 40), ("s2", 4, 40)]
