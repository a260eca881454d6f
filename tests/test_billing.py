import pytest

from consigna.plans import billing
from consigna.plans.sql import reference_sql
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("statement_totals", billing.run_statement_totals, "name"),
    ("invoice_drafts", billing.run_invoice_drafts, "line"),
    ("payment_drafts", billing.run_payment_drafts, "name"),
    ("project_drafts", billing.run_project_drafts, "project_name"),
    ("open_statements", billing.run_open_statements, "name"),
    ("invoice_write_offs", billing.run_invoice_write_offs, "name"),
    ("order_backlog", billing.run_order_backlog, "line"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)
