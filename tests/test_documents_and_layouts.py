"""Checks for the reports that have no SQL statement: layouts are compared with the report they
reshape, document helpers with small worked examples."""

import math

import pytest

from consigna.operators.periods import period_ranges
from consigna.plans import audits, billing, profit, warehouse
from consigna.plans.profit import PNL_METRICS
from tests.builders import frame


def test_matrix_is_the_report_transposed(spark, root):
    pnl = {r.period_start: r for r in profit.run_period_pnl(spark, root, grain="quarter").collect()}
    matrix = {r.metric: r for r in profit.run_pnl_matrix(spark, root).collect()}
    assert sorted(matrix) == sorted(PNL_METRICS)
    starts = sorted(pnl)
    for metric, row in matrix.items():
        values = [float(getattr(pnl[s], metric)) for s in starts]
        got = [row[f"q{i + 1}"] for i in range(len(starts))]
        assert got == pytest.approx(values, rel=1e-9, abs=1e-9), metric
        assert row.total == pytest.approx(sum(values), rel=1e-9, abs=1e-6), metric


def test_corrected_matrix_totals_are_ratios_of_totals(spark):
    periods = period_ranges("2022-01-01", "2022-02-28", "month")
    pnl = spark.createDataFrame([(periods[0].start, 100.0, 10.0, 0.1), (periods[1].start, 300.0, 90.0, 0.3)],
                                "period_start date, sales_amount double, net_profit double, net_profit_percent double")
    metrics = ["sales_amount", "net_profit", "net_profit_percent"]
    got = {r.metric: r.total for r in profit.pnl_matrix(pnl, periods, metrics, corrected=True).collect()}
    assert got == {"sales_amount": 400, "net_profit": 100, "net_profit_percent": 0.25}


def test_total_row_sums_the_columns(spark, root):
    rows = profit.run_report_total_row(spark, root).collect()
    body = [r for r in rows if r.label != "Total"]
    total = [r for r in rows if r.label == "Total"]
    assert len(body) == 12 and len(total) == 1
    for c in ("sales_amount", "net_profit", "net_profit_percent"):
        assert math.isclose(total[0][c], sum(r[c] for r in body), rel_tol=1e-9, abs_tol=1e-6), c
    assert total[0].total_qty == sum(r.total_qty for r in body)
    assert total[0].period_start is None


def test_agreement_type_needs_the_documents_customer(spark):
    docs = spark.createDataFrame([("D1", "A1", "C1", "Sale"), ("D2", "A1", "C2", None), ("D3", None, "C1", None)],
                                 "name string, agreement string, customer string, agreement_type string")
    register = spark.createDataFrame([("A1", "C1", "Commission")], "agreement string, customer string, agreement_type string")
    got = {r.name: r.agreement_type for r in billing.attach_agreement(docs, register).collect()}
    assert got == {"D1": "Commission", "D2": None, "D3": None}


def test_projected_stock_by_item_and_warehouse(spark):
    lines = spark.createDataFrame([("L1", "I1", "W1"), ("L2", "I1", "W2"), ("L3", "I2", None)],
                                  "name string, item_code string, warehouse string")
    bins = spark.createDataFrame([("I1", "W1", 7.0), ("I1", "W3", 5.0)], "item_code string, warehouse string, projected_qty double")
    got = {r.name: r.projected_qty for r in billing.attach_projected_qty(lines, bins).collect()}
    assert got == {"L1": 7.0, "L2": 0.0, "L3": 0.0}


def test_project_mismatches(spark):
    statement = "Commission Agent Report"
    heads = frame(spark, "trade_headers", [
        {"name": "S1", "doc_type": statement, "customer": "C1", "project": "P1"},
        {"name": "S2", "doc_type": statement, "customer": "C1", "project": "P2"},
        {"name": "S3", "doc_type": statement, "customer": "C1", "project": "P9"},
        {"name": "S4", "doc_type": statement, "customer": "C1", "project": "P3"},
        {"name": "S5", "doc_type": statement, "customer": "C1", "project": " "},
        {"name": "O1", "doc_type": "Sales Order", "customer": "C1", "project": "P9"},
    ])
    projects = spark.createDataFrame([("P1", "C1"), ("P2", "C2"), ("P3", None)], "project string, customer string")
    got = sorted((r.statement, r.reason) for r in audits.project_mismatches(heads, projects).collect())
    assert got == [("S2", "other customer"), ("S3", "missing")]


def test_scans_become_slip_lines(spark):
    scans = spark.createDataFrame([
        ("PS1", 1, "B1", "SN2", ""), ("PS1", 2, "B1b", "SN1", "BT1"), ("PS1", 3, "B1", "", "BT2"),
        ("PS1", 4, "B1", " ", ""), ("PS1", 5, "X", "", ""), ("PS2", 1, "B2", "", ""),
    ], "slip string, scan_seq int, code string, serial_no string, batch_no string")
    codes = spark.createDataFrame([("B1", "I1"), ("B1b", "I1"), ("B2", "I2")], "barcode string, item_code string")
    got = {(r.slip, r.item_code): r for r in warehouse.tally_scans(scans, codes).collect()}
    one = got[("PS1", "I1")]
    assert (one.qty, one.serial_no, one.batch_no, one.barcode, one.rejected) == (4, "SN2\nSN1", "BT2", "B1", False)
    bad = got[("PS1", None)]
    assert (bad.qty, bad.barcode, bad.rejected) == (1, "X", True)
    assert (got[("PS2", "I2")].qty, got[("PS2", "I2")].serial_no, got[("PS2", "I2")].batch_no) == (1, "", None)


def test_one_label_row_per_copy(spark):
    lines = spark.createDataFrame([("ART-red-M", 2), ("ART--L", 1), ("PLAIN", 1), ("ART-red-M", 0)],
                                  "item_code string, qty int")
    items = spark.createDataFrame([("ART-red-M", "Dress red M", "ART"), ("ART--L", "Dress L", "ART"),
                                   ("PLAIN", "Plain", None)], "item_code string, item_name string, variant_of string")
    barcodes = spark.createDataFrame([("222", "ART-red-M", 2), ("111", "ART-red-M", 1), ("333", "PLAIN", None)],
                                     "barcode string, parent string, idx int")
    got = sorted((r.item_code, r.colour, r.size, r.barcode, r.copy)
                 for r in warehouse.label_rows(lines, items, barcodes).collect())
    assert got == [("ART--L", "", "L", None, 1), ("ART-red-M", "red", "M", "111", 1), ("ART-red-M", "red", "M", "111", 2),
                   ("PLAIN", None, None, "333", 1)]
