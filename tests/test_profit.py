import pytest

from consigna.plans import profit
from consigna.plans.sql import reference_sql
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("period_sales_totals", profit.run_period_sales_totals, "period_start"),
    ("units_by_office", profit.run_units_by_office, "period_start"),
    ("period_average_cost", profit.run_period_average_cost, ["item_code", "period_start"]),
    ("period_cost_of_goods", profit.run_period_cost_of_goods, "period_start"),
    ("snapshot_storage_by_period", profit.run_snapshot_storage_by_period, "period_start"),
    ("statement_storage_by_period", profit.run_statement_storage_by_period, "period_start"),
    ("storage_estimate", profit.run_storage_estimate, ["stock"]),
    ("period_pnl", profit.run_period_pnl, "period_start"),
    ("resolve_barcode_items", profit.run_resolve_barcode_items, "rrd_id"),
    ("brand_margin_trend", profit.run_brand_margin_trend, ["month", "brand"]),
    ("sale_profit", profit.run_sale_profit, "rrd_id"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)
