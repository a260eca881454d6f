import pytest

from consigna.operators.periods import fiscal_periods
from consigna.plans import trends
from consigna.plans.sql import reference_sql
from tests.builders import frame
from tests.conftest import assert_frames_match, to_pandas

CASES = [
    ("trend_pivot", trends.run_trend_pivot, "item_code"),
    ("trend_drilldown", trends.run_trend_drilldown, ["customer", "item_code"]),
    ("entity_matrix", trends.run_entity_matrix, "customer"),
    ("territory_tree_rollup", trends.run_territory_tree_rollup, "name"),
    ("order_type_rollup", trends.run_order_type_rollup, "name"),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, duck, name, job, key):
    got = to_pandas(job(spark, root))
    want = duck.execute(reference_sql(name)).df()
    assert_frames_match(got, want, key)


def test_drilldown_subtotal_precedes_details(spark, root):
    rows = trends.run_trend_drilldown(spark, root).collect()
    seen = set()
    for r in rows:
        if r.item_code is None:
            seen.add(r.customer)
        else:
            assert r.customer in seen


def test_tree_roots_hold_all_facts(spark):
    tree = spark.createDataFrame(
        [("T", "root", None, 1, 10), ("T", "A", "root", 2, 7), ("T", "a1", "A", 3, 4),
         ("T", "a2", "A", 5, 6), ("T", "B", "root", 8, 9)],
        "tree_type string, name string, parent string, lft int, rgt int")
    own = spark.createDataFrame([("A", 1.0), ("a1", 10.0), ("a2", 5.0), ("B", 7.0), ("elsewhere", 99.0)],
                                "node string, own double")
    got = {r.name: (r.depth, r.value) for r in trends.tree_rollup(tree, own, "T").collect()}
    assert got == {"root": (0, 23.0), "A": (1, 16.0), "a1": (2, 10.0), "a2": (2, 5.0), "B": (1, 7.0)}


@pytest.mark.parametrize("doc_type,dimension,keys", [
    ("Sales Order", "item", ["i1", "i2"]), ("Sales Order", "item_group", ["g1", "g2"]), ("Sales Order", "customer", ["c1", "c2"]),
    ("Sales Order", "customer_group", ["cg1", "cg2"]), ("Sales Order", "territory", ["t1", "t2"]), ("Sales Order", "project", ["p1", "p2"]),
    ("Purchase Order", "supplier", ["s1", "s2"]), ("Purchase Order", "supplier_group", ["sg1", "sg2"]), ("Purchase Order", "project", ["lp1", "lp2"]),
    ("Quotation", "customer", ["c1", "c2"])])
def test_pivot_by_every_dimension_over_fiscal_quarters(spark, doc_type, dimension, keys):
    # Document 1 lies in the first and second quarter of a fiscal year from April, document 2 in the last.
    headers = frame(spark, "trade_headers", [dict(
        name=f"{n}{day}", doc_type=doc_type, docstatus=1, status="Open", transaction_date=day, customer=f"c{n}", party_name=f"c{n}", quotation_to="Customer",
        customer_group=f"cg{n}", territory=f"t{n}", project=f"p{n}", supplier=f"s{n}") for n, day in [(1, "2022-04-01"), (1, "2022-07-01"), (2, "2023-03-31"), (2, "2023-04-01")]])
    lines = frame(spark, "trade_lines", [dict(name=str(i), parent=p, item_code=f"i{p[0]}", item_group=f"g{p[0]}", project=f"lp{p[0]}", stock_qty=i, base_net_amount=10 * i)
                                         for i, p in enumerate(["12022-04-01", "12022-07-01", "22023-03-31", "22023-04-01"], 1)])
    suppliers = spark.createDataFrame([("s1", "sg1"), ("s2", "sg2")], "name string, supplier_group string") if dimension == "supplier_group" else None
    year = fiscal_periods("2022-04-01", "2023-03-31", "quarter")
    rows = trends.trend_pivot(headers, lines, doc_type, dimension, year, suppliers=suppliers).collect()
    assert {r[0]: (r.qty_apr_jun, r.qty_jul_sep, r.amt_oct_dec, r.amt_jan_mar, r.total_qty) for r in rows} == {
        keys[0]: (1, 2, None, None, 3), keys[1]: (None, None, None, 30, 3)}
