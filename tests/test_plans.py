"""Physical plan checks: built-in expressions only, no pairing of fact rows, filters in the scan."""

import pytest

from consigna.plans import ( profit
                            )


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_settlement_filters_reach_the_scan(spark, root, capsys):
    plan = _plan(profit.run_period_pnl(spark, root), capsys)
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "settlement_lines" in b]
    assert blocks
    scan = blocks[0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "supplier_oper_name" in pushed and "sale_dt" in pushed
    assert "nm_id" not in schema and "sa_name" not in schema


def test_first_day_storage_reads_only_period_starts(spark, root, capsys):
    plan = _plan(profit.run_period_pnl(spark, root), capsys)
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "stock_snapshots" in b]
    assert blocks
    for scan in blocks:
        pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
        assert "In(last_change_date" in pushed
