import datetime as dt

import pytest

from consigna.session import fresh_folder
from consigna.sources import feeds
from consigna.sources.schemas import SALE_FEED, SETTLEMENT_LINES
from consigna.sources.sql import reference_sql
from consigna.sources.tables import read_table
from tests.builders import frame
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("load_settlement_lines", feeds.run_load_settlement_lines, "rrd_id"),
    ("load_stock_feed", feeds.run_load_stock_feed,
     ["last_change_date", "barcode", "warehouse_name", "nm_id", "quantity", "quantity_full", "subject"]),
    ("load_sale_feed", feeds.run_load_sale_feed, "sale_id"),
    ("load_order_feed", feeds.run_load_order_feed, "odid"),
    ("reload_settlement_range", feeds.run_reload_settlement_range, "rrd_id"),
    ("import_subject_tariffs", feeds.run_import_subject_tariffs, "subject"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)


def test_settlement_reload_adds_nothing(spark, root):
    store = fresh_folder(spark, "test-settlement")
    pages = read_table(spark, root, "settlement_lines")
    first = feeds.load_settlement(pages, store).count()
    assert feeds.load_settlement(pages, store).count() == first
    assert feeds.load_settlement(pages.sample(fraction=0.3, seed=1), store).count() == first


def test_pages_loaded_twice_give_each_line_once(spark):
    store = fresh_folder(spark, "test-pages")
    base = dict.fromkeys(SETTLEMENT_LINES.fieldNames())
    rows = []
    for rid in (1, 2, 2, 3):
        r = dict(base, rrd_id=rid, rr_dt=dt.date(2021, 1, 4), barcode=f"b{rid}")
        rows.append(tuple(r[c] for c in SETTLEMENT_LINES.fieldNames()))
    pages = spark.createDataFrame(rows, SETTLEMENT_LINES)
    feeds.load_settlement(pages.filter("rrd_id <= 2"), store)
    feeds.load_settlement(pages.filter("rrd_id >= 2"), store)
    assert sorted(r.rrd_id for r in feeds.load_settlement(pages, store).collect()) == [1, 2, 3]


def test_sale_reload_is_stable(spark, root):
    store = fresh_folder(spark, "test-sales")
    batch = read_table(spark, root, "sale_feed")
    first = sorted(map(tuple, feeds.load_sales(batch, store).collect()))
    assert sorted(map(tuple, feeds.load_sales(batch, store).collect())) == first


def _sales(spark, rows):
    data = []
    for sale_id, day, for_pay in rows:
        r = dict.fromkeys(SALE_FEED.fieldNames())
        r.update(sale_id=sale_id, last_change_date=day, for_pay=for_pay, is_storno=0, quantity=1, nm_id=1,
                 date=dt.datetime.combine(day, dt.time()), last_change_date_and_time=dt.datetime.combine(day, dt.time()))
        data.append(tuple(r[c] for c in SALE_FEED.fieldNames()))
    return spark.createDataFrame(data, SALE_FEED)


def _stock(spark, rows):
    """Stock rows of one day: extract date, nm_id, quantity."""
    data = [dict(last_change_date="2022-03-07", last_change_date_and_time="2022-03-07", extract_date=e, nm_id=n, quantity=q, quantity_full=q,
                 barcode=f"b{n}", warehouse_name="w", subject="Shirts") for e, n, q in rows]
    return frame(spark, "stock_snapshots", data)


def test_a_corrected_extract_replaces_its_day_and_an_older_one_changes_nothing(spark):
    store = fresh_folder(spark, "test-stock")
    old_rate, new_rate = (frame(spark, "subject_tariffs", [dict(subject="Shirts", cost=1, wb_percentage_remuneration=1, cost_storage=r)]) for r in (1, 5))

    def load(rows, tariffs=old_rate, **kw):
        stored = feeds.load_stock(_stock(spark, rows), tariffs, store, **kw)
        return sorted((str(r.extract_date)[-2:], r.nm_id, r.quantity, r.cost_storage) for r in stored.collect())

    assert load([("2022-03-08", 1, 10), ("2022-03-08", 2, 4)]) == [("08", 1, 10, 10.0), ("08", 2, 4, 4.0)]
    assert load([("2022-03-08", 1, 7)]) == [("08", 1, 7, 7.0)]
    assert load([("2022-03-07", 1, 99)], new_rate) == [("08", 1, 7, 7.0)]
    # Parts of one extract add up in a stream, and stored rows keep their cost.
    parts = [("08", 1, 7, 7.0), ("08", 3, 2, 10.0)]
    assert load([("2022-03-08", 3, 2), ("2022-03-08", 1, 7)], new_rate, in_parts=True) == parts
    assert load([("2022-03-08", 3, 2)], old_rate, in_parts=True) == parts
    assert load([("2022-03-07", 4, 1)], new_rate, in_parts=True) == parts
    assert load([("2022-03-09", 4, 1)], new_rate, in_parts=True) == [("09", 4, 1, 5.0)]
