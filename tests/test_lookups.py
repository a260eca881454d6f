import datetime as dt
from consigna.plans.audits import predecessor_mismatches
from consigna.plans.replenish import seasonality
from consigna.sources.feeds import log_ambiguous_subjects
from tests.builders import frame


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_barcodes_without_recent_sales_have_no_season(spark):
    def sale(i, barcode, day, quantity):
        return dict(rrd_id=i, supplier_oper_name="Продажа", barcode=barcode, sale_dt=f"{day} 10:00:00", quantity=quantity)

    lines = [sale(1, "b1", "2022-08-31", 6), sale(1, "b1", "2022-08-31", 6), sale(2, "b1", "2022-07-01", 3),
             sale(3, "b2", "2021-01-01", 4)]
    table = frame(spark, "settlement_lines", lines)
    target = dt.date(2023, 8, 16)
    assert rows_of(seasonality(table, [target], whole_month=True)) == [("b1", 6, 3, 2.0), ("b2", 0, 0, 1.0)]
    assert rows_of(seasonality(table, [target], whole_month=True, all_barcodes=False)) == [("b1", 6, 3, 2.0)]
    # Otherwise only midnight counts on a month's last day.
    assert rows_of(seasonality(table, [target])) == [("b1", 0, 3, 1.0), ("b2", 0, 0, 1.0)]


def test_invoice_that_differs_from_its_delivery_note(spark):
    headers = frame(spark, "trade_headers", [
        dict(name="SI-1", doc_type="Sales Invoice", docstatus=1, company="A", currency="RUB"),
        dict(name="DN-1", doc_type="Delivery Note", docstatus=1, company="B", currency="RUB")])
    lines = frame(spark, "trade_lines", [dict(name="l1", parent="SI-1", delivery_note="DN-1"),
                                         dict(name="l2", parent="SI-1", delivery_note="DN-9")])
    assert rows_of(predecessor_mismatches(headers, lines, link="delivery_note")) == [("SI-1", "DN-1", "company")]
    assert predecessor_mismatches(headers, lines).isEmpty()


def test_ambiguous_subjects_are_listed_beside_the_stock(spark, tmp_path):
    tariffs = frame(spark, "subject_tariffs", [dict(subject="Shirt", cost=1), dict(subject="Shirt", cost=2), dict(subject="Hat", cost=3)])
    listed = log_ambiguous_subjects(tariffs, f"{tmp_path}/stock")
    assert rows_of(listed.select("subject", "n_rows")) == [("Shirt", 2)]
