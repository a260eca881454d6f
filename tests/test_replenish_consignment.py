import pytest

from consigna.plans import consignment, replenish
from consigna.plans.sql import reference_sql
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("demand_base", replenish.run_demand_base, "item_code"),
    ("seasonality_coefficients", replenish.run_seasonality_coefficients, "barcode"),
    ("purchase_plan", replenish.run_purchase_plan, "item_code"),
    ("consignment_balance", consignment.run_consignment_balance, "item_code"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)
