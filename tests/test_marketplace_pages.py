import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from consigna.sources.feeds import load_pages
from consigna.sources.marketplace import FEEDS, read_pages
from consigna.sources.schemas import SALE_FEED, STOCK_SNAPSHOTS, SUBJECT_TARIFFS
from consigna.sources.tables import read_table

TO_MICROSECOND = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _write(rows):
    folder = tempfile.mkdtemp(prefix="consigna-pages-")
    with open(os.path.join(folder, "page-1.json"), "w", encoding="utf-8") as fh:
        json.dump(rows, fh, ensure_ascii=False)
    return folder


def test_stock_page_keys_and_times(spark):
    # Made-up stock page in the marketplace's field naming, for the test.
    page = [{"lastChangeDate": "2022-03-07T10:15:30.123456", "supplierArticle": "TS-1", "techSize": "M",
             "barcode": "460000000001", "quantity": 5, "isSupply": True, "isRealization": False,
             "quantityFull": 7, "quantityNotInOrders": 5, "warehouseName": "Коледино", "inWayToClient": 1,
             "inWayFromClient": 1, "nmId": 11, "subject": "Рубашки", "category": "Одежда", "daysOnSite": 30,
             "brand": "Lumo", "SCCode": "Tech", "Price": 1200, "Discount": 15},
            {"lastChangeDate": "2022-03-07T00:00:00", "barcode": None, "quantity": 1, "quantityFull": 1,
             "nmId": 12, "warehouseName": "Подольск", "sccode": "lower-case key reads as NULL"}]
    rows = read_pages(spark, _write(page), "stocks", extract_date="2022-03-07").collect()
    assert list(rows[0].asDict()) == STOCK_SNAPSHOTS.fieldNames()
    first = sorted(rows, key=lambda r: r.nm_id)[0]
    assert first.last_change_date == dt.date(2022, 3, 7)
    assert first.last_change_date_and_time == dt.datetime(2022, 3, 7, 10, 15, 30, 123456)
    assert first.sc_code == "Tech" and first.price == Decimal("1200.00") and first.discount == Decimal("15.00")
    assert first.extract_date == dt.date(2022, 3, 7)
    second = sorted(rows, key=lambda r: r.nm_id)[1]
    assert second.sc_code is None and second.barcode is None


def test_sale_page_irregular_keys(spark):
    # Made-up sales page, for the test.
    page = [{"date": "2022-03-01T12:00:00", "lastChangeDate": "2022-03-02T08:00:00", "saleID": "S123",
             "incomeID": 77, "IsStorno": 1, "forPay": 812.55, "quantity": 1, "nmId": 5}]
    row = read_pages(spark, _write(page), "sales").collect()[0]
    assert list(row.asDict()) == SALE_FEED.fieldNames()
    assert row.sale_id == "S123" and row.income_id == 77 and row.is_storno == 1
    assert row.for_pay == Decimal("812.55") and row.last_change_date == dt.date(2022, 3, 2)


def _files(root, pages):
    for name, text in pages.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text if isinstance(text, str) else json.dumps(text, ensure_ascii=False))


def _order(odid, **values):
    return {"odid": odid, "lastChangeDate": "2022-03-02T08:00:00", "date": "2022-03-01T12:00:00", "nmId": 5, "quantity": 1, "totalPrice": 10.1, "isCancel": False} | values


def test_what_cannot_be_stored_goes_to_quarantine_once(spark, tmp_path):
    # Made-up order pages, some of them deliberately broken, for the test.
    _files(tmp_path / "in", {"1.json": [_order(1), _order(2, quantity="many")], "2.json": "[]", "3.json": '[{"odid": 3, "lastCh', "4.json": {"errors": ["busy"]},
                             "5.json": "Too many requests", "7.json": [{"odId": 8}], "6.json": [_order(None), _order(6, lastChangeDate=None), _order(7)]})
    store, bad = str(tmp_path / "orders"), str(tmp_path / "quarantine")
    for _ in range(2):
        stored = load_pages(spark, str(tmp_path / "in"), "orders", store, bad)
        assert sorted((r.odid, r.total_price) for r in stored.collect()) == [(1, Decimal("10.10")), (7, Decimal("10.10"))]
        kept = spark.read.parquet(bad).collect()
        assert sorted((os.path.basename(r.page), r.reason) for r in kept) == [
            ("1.json", "a record with a value of the wrong type"), ("3.json", "not a complete array of records"), ("4.json", "not a complete array of records"),
            ("5.json", "not a complete array of records"), ("6.json", "a record without last_change_date_and_time"), ("6.json", "a record without odid"),
            ("7.json", "not a record of this feed")]
    assert json.loads(next(r.record for r in kept if r.reason == "a record with a value of the wrong type"))["quantity"] == "many"


def test_stock_pages_name_their_extract_or_lie_in_its_folder(spark, tmp_path):
    # Made-up stock pages, for the test.
    row = {"lastChangeDate": "2022-03-07T00:00:00", "nmId": 1, "quantity": 1, "quantityFull": 1, "warehouseName": "w", "subject": "s"}
    _files(tmp_path / "in", {"a/1.json": [row | {"extractDate": "2022-03-09", "nmId": 2}], "2022-03-08/1.json": [row], "b/1.json": [row | {"nmId": 3}]})
    stored = load_pages(spark, str(tmp_path / "in"), "stocks", str(tmp_path / "stock"), str(tmp_path / "bad"), spark.createDataFrame([], SUBJECT_TARIFFS))
    assert [(r.nm_id, r.extract_date) for r in stored.collect()] == [(2, dt.date(2022, 3, 9))]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["a record without extract_date"]


def test_every_feed_reads_back_what_its_pages_hold(spark, root, tmp_path):
    tables = {"stocks": "stock_snapshots", "orders": "order_feed", "sales": "sale_feed", "settlement": "settlement_lines"}
    for feed, table in tables.items():
        rows = read_table(spark, root, table).limit(500).cache()
        keys, schema = FEEDS[feed]
        rows.select(F.to_json(F.struct(*[F.col(c).alias(k) for k, c in keys.items()]), TO_MICROSECOND).alias("r")).agg(
            F.concat(F.lit("["), F.array_join(F.collect_list("r"), ","), F.lit("]"))).write.text(str(tmp_path / feed))
        got = read_pages(spark, str(tmp_path / feed), feed)
        assert got.columns == schema.fieldNames()
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty(), feed
