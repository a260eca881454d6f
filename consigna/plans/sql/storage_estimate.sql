-- Rough storage cost of March 2022 from the opening snapshot and the month's sale units.
WITH newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
  WHERE s.last_change_date = DATE '2022-03-01'
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
  WHERE supplier_oper_name = 'Продажа'
    AND sale_dt >= TIMESTAMP '2022-03-01 00:00:00' AND sale_dt <= TIMESTAMP '2022-03-31 00:00:00'
), t AS (
  SELECT (SELECT COALESCE(SUM(quantity), 0) FROM stock)::BIGINT AS stock,
         (SELECT COALESCE(SUM(quantity), 0) FROM lines)::BIGINT AS units
)
SELECT stock, units, ((stock - units / 7.0 * 60) * 0.5 * 7)::DOUBLE AS storage FROM t
