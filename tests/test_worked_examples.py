import datetime as dt

import pytest
from consigna.operators.periods import assign_fiscal_periods, fiscal_periods, period_ranges
from consigna.operators.stock import with_storage_cost
from consigna.plans import billing, consignment, profit, replenish, warehouse
from tests.builders import frame

SALE, LOGISTICS, RETURN = "Продажа", "Логистика", "Возврат"
W, C = "Основной - СТ", "ТК Северная Торговля"


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(
        [(1, 2000, 30, 10, 300.0, 20, 50, False)],
        "nm_id long, current_retail_price long, current_discount_site long, current_promo_code_discount long, "
        "valuation_rate double, fee_pct long, delivery_cost long, missing_tariff boolean")


@pytest.fixture(scope="module")
def january(spark):
    line = dict(brand_name="B", subject_name="Shirt", rr_dt="2021-02-01", rr_dt_and_time="2021-02-01 00:00:00",
                order_dt="2021-01-01 00:00:00", nm_id=1, realizationreport_id=1)
    rows = [
        dict(line, rrd_id=1, supplier_oper_name=SALE, barcode="b1", sale_dt="2021-01-10 00:00:00", quantity=2,
             retail_price_withdisc_rub=1000, retail_commission=150, for_pay=850, delivery_rub=0, retail_amount=1000),
        dict(line, rrd_id=2, supplier_oper_name=SALE, barcode="b2", sale_dt="2021-01-20 00:00:00", quantity=1,
             retail_price_withdisc_rub=500, retail_commission=75, for_pay=425, delivery_rub=0, retail_amount=500),
        dict(line, rrd_id=3, supplier_oper_name=LOGISTICS, barcode="b1", sale_dt="2021-01-10 00:00:00", quantity=0,
             retail_price_withdisc_rub=0, retail_commission=0, for_pay=0, delivery_rub=60, retail_amount=0),
        dict(line, rrd_id=4, supplier_oper_name=RETURN, barcode="b1", sale_dt="2021-01-12 00:00:00", quantity=1,
             retail_price_withdisc_rub=500, retail_commission=75, for_pay=425, delivery_rub=0, retail_amount=500),
        dict(line, rrd_id=5, supplier_oper_name=SALE, barcode="b1", sale_dt="2021-01-31 10:00:00", quantity=1,
             retail_price_withdisc_rub=400, retail_commission=60, for_pay=340, delivery_rub=0, retail_amount=400),
    ]
    settlement = frame(spark, "settlement_lines", rows + rows[:1])
    barcodes = frame(spark, "item_barcodes", [dict(barcode="b1", parent="I1"), dict(barcode="b2", parent="I2")])
    items = frame(spark, "catalog_items", [dict(item_code="I1", item_name="Item 1"), dict(item_code="I2", item_name="Item 2")])
    ledger = frame(spark, "valuation_ledger", [
        dict(name="L1", item_code="I1", warehouse=W, company=C, valuation_rate=200,
             creation="2021-01-05 09:00:00", modified="2021-01-06 09:00:00", is_cancelled=False),
        dict(name="L2", item_code="I1", warehouse=W, company=C, valuation_rate=300,
             creation="2021-01-15 09:00:00", modified="2021-01-15 09:00:00", is_cancelled=False)])
    stocks = frame(spark, "stock_snapshots", [
        dict(last_change_date="2021-01-01", extract_date="2021-01-01", barcode="b1", quantity=100, quantity_full=100,
             warehouse_name="Коледино", subject="Shirt", nm_id=1, last_change_date_and_time="2021-01-01 06:00:00")])
    tariffs = frame(spark, "subject_tariffs", [dict(subject="Other", wb_percentage_remuneration=15, cost=40)])
    return settlement, barcodes, items, ledger, stocks, tariffs


def test_january_pnl(january):
    settlement, barcodes, items, ledger, stocks, tariffs = january
    periods = period_ranges("2021-01-01", "2021-01-31", "month")
    r = profit.period_pnl(settlement, barcodes, ledger, stocks, tariffs, periods).first()
    assert r.label == "Jan 2021"
    assert (r.sales_amount, r.amount_commission_wb, r.commission_percent_wb) == (1500, 225, 0.15)
    assert (r.amount_logistics, r.cost_storage, r.supplier_remuneration) == (60, 3, 1275)
    assert r.calculated_supplier_remuneration == pytest.approx(1212)
    assert (r.amount_purchases, r.net_profit, r.total_qty) == (250, 1025, 3)
    assert r.calculated_net_profit == pytest.approx(962)


def test_storage_estimate_and_sale_profit(spark, january):
    settlement, barcodes, items, ledger, stocks, tariffs = january
    est = profit.storage_estimate(stocks, settlement, "2021-01-01", "2021-01-31").first()
    assert round(est.storage, 6) == 260
    storage = spark.createDataFrame([(40.0,)], "cost_storage double")
    got = {r.barcode: r for r in profit.sale_profit(settlement, barcodes, items, ledger, stocks, "2021-01-01",
                                                    "2021-01-31", storage_total=storage).collect()}
    assert (got["b1"].amount_purchases, got["b1"].net_profit) == (200, 650)
    assert (got["b2"].amount_purchases, got["b2"].net_profit) == (-50, 475)
    assert got["b2"].item_code == "I2"


def test_storage_rate_missing_zero_and_set(spark):
    stock = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100)], "subject string, quantity_full long")
    tariffs = frame(spark, "subject_tariffs", [dict(subject="b", cost_storage=0), dict(subject="c", cost_storage=0.05)])
    got = {r.subject: r.cost_storage for r in with_storage_cost(stock, tariffs).collect()}
    assert got == pytest.approx({"a": 3.0, "b": 0.0, "c": 5.0})


def test_week_labels_over_new_year():
    got = [(p.start, p.end, p.label) for p in period_ranges("2020-12-30", "2021-01-05", "week")]
    assert got == [(dt.date(2020, 12, 28), dt.date(2021, 1, 3), "Week 53 2020"),
                   (dt.date(2021, 1, 4), dt.date(2021, 1, 5), "Week 1 2021")]


def test_more_than_52_periods_are_kept():
    assert len(period_ranges("2020-01-01", "2021-12-31", "week")) == 105


def test_purchase_plan(spark):
    demand = spark.createDataFrame([("I1", "Item", "Nos", "b1", 60, 50), ("I2", "Item 2", "Nos", None, 10, 5)],
                                   "item_code string, item_name string, stock_uom string, barcode string, "
                                   "sales_qty long, remainder_qty long")
    base = dict(supplier_oper_name=SALE, barcode="b1", rr_dt="2020-06-01")
    lines = [dict(base, rrd_id=i, sale_dt=f"2020-{m:02d}-15 12:00:00", quantity=q)
             for i, (m, q) in enumerate([(3, 10), (4, 20), (5, 10)])]
    settlement = frame(spark, "settlement_lines", lines)
    got = {r.item_code: r.purchase_goods for r in
           replenish.purchase_plan(demand, settlement, "2021-03-01", 30, 30, 10).collect()}
    assert got["I1"] == pytest.approx(45)
    assert got["I2"] == 0


def test_consignment_balance(spark):
    heads = frame(spark, "trade_headers", [
        dict(name="SO", doc_type="Sales Order", docstatus=1, agreement_type="Commission", customer="AG",
             transaction_date="2021-01-01"),
        dict(name="CAR", doc_type="Commission Agent Report", docstatus=1, agreement_type="Commission",
             customer="AG", transaction_date="2021-01-10"),
        dict(name="DN", doc_type="Delivery Note", docstatus=1, agreement_type="Commission", customer="AG",
             transaction_date="2021-01-12", is_return=True)])
    lines = frame(spark, "trade_lines", [
        dict(name="1", parent="SO", item_code="I", item_name="Item", stock_uom="Nos", qty=100, amount=0),
        dict(name="2", parent="CAR", item_code="I", qty=60, amount=6000, award=900),
        dict(name="3", parent="DN", item_code="I", qty=-5, amount=0)])
    r = consignment.consignment_balance(heads, lines, "2021-12-31").first()
    assert (r.sales_amount, r.remainder_qty, r.corrected_remainder) == (5100, 45, 35)


def test_invoice_remainder(spark):
    heads = frame(spark, "trade_headers", [dict(name="CAR", doc_type="Commission Agent Report", docstatus=1,
                                                conversion_rate=2)])
    lines = frame(spark, "trade_lines", [dict(name="1", parent="CAR", item_code="I", qty=10, rate=100, amount=1000,
                                              base_amount=1000, billed_amt=400, award=5)])
    r = billing.invoice_lines(heads, lines).first()
    assert (r.amount, r.base_amount, r.qty, r.award) == (600, 1200, 6, 5)


def test_overpacking_limit(spark):
    heads = frame(spark, "trade_headers", [
        dict(name="DN", doc_type="Delivery Note", docstatus=1),
        dict(name="PS1", doc_type="Packing Slip", docstatus=1, delivery_note="DN", from_case_no=1, to_case_no=2),
        dict(name="PS2", doc_type="Packing Slip", docstatus=0, delivery_note="DN", from_case_no=3, to_case_no=5)])
    lines = frame(spark, "trade_lines", [
        dict(name="d", parent="DN", idx=1, item_code="I", qty=20),
        dict(name="p1", parent="PS1", idx=1, item_code="I", qty=4),
        dict(name="p2", parent="PS2", idx=1, item_code="I", qty=5),
        dict(name="p3", parent="PS2", idx=2, item_code="X", qty=1)])
    faults = {(r.slip, r.item_code): r for r in warehouse.overpacked_slips(heads, lines).collect()}
    assert faults[("PS2", "I")].packed_total == 23 and faults[("PS2", "I")].limit == 5
    assert ("PS1", "I") in faults and faults[("PS2", "X")].due == 0
    stray = [(r.slip, r.item_code) for r in warehouse.stray_packed_items(heads, lines).collect()]
    assert stray == [("PS2", "X")]
    packed = {r.item_code: (r.due, r.packed) for r in warehouse.packed_quantities(heads, lines).collect()}
    assert packed == {"I": (20, 23)}


def test_fiscal_grains():
    halves = period_ranges("2022-03-10", "2022-12-31", "half_year")
    assert [(p.start, p.end, p.label) for p in halves] == [
        (dt.date(2022, 3, 1), dt.date(2022, 8, 31), "Mar-Aug 2022"),
        (dt.date(2022, 9, 1), dt.date(2022, 12, 31), "Sep-Dec 2022")]
    years = period_ranges("2022-05-01", "2023-06-30", "year", fiscal_start=(4, 1))
    assert [(p.start, p.end, p.label) for p in years] == [
        (dt.date(2022, 4, 1), dt.date(2023, 3, 31), "2022-2023"),
        (dt.date(2023, 4, 1), dt.date(2023, 6, 30), "2023-2024")]


def test_fiscal_year_slices(spark):
    quarters = fiscal_periods("2022-04-01", "2023-03-31", "quarter")
    assert [(p.start, p.end, p.label) for p in quarters] == [
        (dt.date(2022, 4, 1), dt.date(2022, 6, 30), "Apr-Jun"),
        (dt.date(2022, 7, 1), dt.date(2022, 9, 30), "Jul-Sep"),
        (dt.date(2022, 10, 1), dt.date(2022, 12, 31), "Oct-Dec"),
        (dt.date(2023, 1, 1), dt.date(2023, 3, 31), "Jan-Mar")]
    assert [p.label for p in fiscal_periods("2022-01-01", "2022-12-31", "month")][:2] == ["Jan", "Feb"]
    short = fiscal_periods("2022-04-01", "2022-11-15", "half_year")
    assert [(p.start, p.end, p.label) for p in short] == [
        (dt.date(2022, 4, 1), dt.date(2022, 9, 30), "Apr-Sep"),
        (dt.date(2022, 10, 1), dt.date(2022, 11, 15), "Oct-Nov")]
    facts = spark.createDataFrame([(dt.date(2022, 4, 1),), (dt.date(2022, 6, 30),), (dt.date(2023, 3, 31),),
                                   (dt.date(2023, 4, 1),), (None,)], "d date")
    got = sorted((r.d, r.label, list(r.months))
                 for r in assign_fiscal_periods(facts, "d", "2022-04-01", "2023-03-31").collect())
    assert got == [(dt.date(2022, 4, 1), "Apr-Jun", ["April", "May", "June"]),
                   (dt.date(2022, 6, 30), "Apr-Jun", ["April", "May", "June"]),
                   (dt.date(2023, 3, 31), "Jan-Mar", ["January", "February", "March"])]


def _stock_rows(spark):
    def row(day, extract, barcode, warehouse, qty):
        return {"last_change_date": day, "extract_date": extract, "last_change_date_and_time": f"{day} 08:00:00",
                "barcode": barcode, "warehouse_name": warehouse, "supplier_article": "A1", "nm_id": 1,
                "quantity": qty, "quantity_full": qty}
    return frame(spark, "stock_snapshots", [
        row("2022-01-03", "2022-01-03", "B1", "W1", 5),
        row("2022-01-10", "2022-01-10", "B1", "W1", 3),
        row("2022-01-10", "2022-01-11", "B1", "W1", 2),
        row("2022-01-03", "2022-01-03", "B2", "W2", 4),
        row("2022-01-03", "2022-01-03", "B2", "W2", 4),
    ])
