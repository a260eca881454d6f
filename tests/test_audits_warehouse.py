import pytest

from consigna.plans import audits, warehouse
from consigna.plans.sql import reference_sql
from tests.builders import frame
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("missing_predecessors", audits.run_missing_predecessors, ["line", "rule"]),
    ("predecessor_mismatches", audits.run_predecessor_mismatches, ["invoice", "sales_order", "field"]),
    ("cancel_blockers", audits.run_cancel_blockers, "statement"),
    ("packed_quantities", warehouse.run_packed_quantities, ["delivery", "item_code"]),
    ("overpacked_slips", warehouse.run_overpacked_slips, ["slip", "item_code"]),
    ("stray_packed_items", warehouse.run_stray_packed_items, ["slip", "item_code"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)


def test_constraint_violations_rules(spark, root, duck):
    got = to_pandas(audits.run_constraint_violations(spark, root))
    assert list(got.columns) == ["table", "key", "rule", "detail"]
    assert not got.duplicated(["table", "key", "rule"]).any()
    want_link = duck.execute("SELECT count(*) FROM trade_lines l WHERE NOT EXISTS "
                             "(SELECT 1 FROM trade_headers h WHERE h.name = l.parent)").fetchone()[0]
    assert (got["rule"] == "link").sum() == want_link
    want_whole = duck.execute("SELECT count(*) FROM trade_lines WHERE uom = 'Шт' AND qty <> floor(qty)").fetchone()[0]
    assert (got["rule"] == "whole").sum() == want_whole
    want_req = duck.execute("SELECT count(*) FROM trade_headers WHERE doc_type = 'Commission Agent Report' AND "
                            "(customer IS NULL OR agreement IS NULL OR start_date IS NULL OR end_date IS NULL "
                            "OR trim(customer) = '' OR trim(agreement) = '')").fetchone()[0]
    assert (got["rule"] == "required").sum() == want_req


def test_each_rule_gives_one_row_per_name(spark):
    good = dict(doc_type="Commission Agent Report", docstatus=1, customer="c", agreement="a", start_date="2022-01-03", end_date="2022-01-09")
    headers = frame(spark, "trade_headers", [dict(good, name="good"), dict(good, name="twice", customer=" "), dict(good, name="twice", agreement=None),
                                             dict(good, name="odd", docstatus=3), dict(good, name="none", docstatus=None),
                                             dict(good, name="late", start_date="2022-02-01"), dict(name="other", doc_type="Sales Order", docstatus=0)])
    lines = frame(spark, "trade_lines", [dict(name="l1", parent="good", uom="Шт", qty=2), dict(name="l2", parent="gone", uom="Шт", qty=1.5),
                                         dict(name="l3", parent=None, uom="kg", qty=1.5)])
    got = {(r.key, r.rule): r.detail for r in audits.constraint_violations(headers, lines).collect()}
    assert got == {("twice", "unique"): "name appears 2 times", ("twice", "required"): "missing agreement", ("odd", "enum"): "docstatus 3",
                   ("none", "enum"): "docstatus NULL", ("late", "period"): "warning: start 2022-02-01 after end 2022-01-09",
                   ("l2", "link"): "parent gone does not exist", ("l2", "whole"): "qty 1.500000 in Шт", ("l3", "link"): "parent NULL does not exist"}
