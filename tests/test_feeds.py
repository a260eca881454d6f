import pytest

from consigna.plans import feeds
from consigna.plans.sql import reference_sql
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("sale_settlement_reconciliation", feeds.run_sale_settlement_reconciliation, ["barcode", "month"]),
    ("weekly_article_sales", feeds.run_weekly_article_sales, ["brand", "article", "week"]),
    ("order_cancellation_rate", feeds.run_order_cancellation_rate, ["subject", "month"]),
    ("latest_stock_position", feeds.run_latest_stock_position, ["barcode", "warehouse_name"]),
    ("return_rate_by_article", feeds.run_return_rate_by_article, ["article", "month"]),
    ("stock_cover_days", feeds.run_stock_cover_days, "barcode"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)
