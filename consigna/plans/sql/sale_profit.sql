-- Profit of every March 2022 sale line: the item's average cost over the month, less the month's
-- logistics and rough storage estimate spread evenly over the sale lines.
WITH lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
  WHERE supplier_oper_name IN ('Продажа', 'Логистика')
    AND sale_dt >= TIMESTAMP '2022-03-01 00:00:00' AND sale_dt <= TIMESTAMP '2022-03-31 00:00:00'
), sales AS (
  SELECT * FROM lines WHERE supplier_oper_name = 'Продажа'
), newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
  WHERE s.last_change_date = DATE '2022-03-01'
), t AS (
  SELECT (SELECT COUNT(*) FROM sales) AS n,
         (SELECT COALESCE(SUM(delivery_rub), 0) FROM lines WHERE supplier_oper_name = 'Логистика')::DOUBLE AS logistics,
         (SELECT COALESCE(SUM(quantity), 0) FROM stock)::BIGINT AS stock,
         (SELECT COALESCE(SUM(quantity), 0) FROM sales)::BIGINT AS units
), overhead AS (
  SELECT logistics / n + ((stock - units / 7.0 * 60) * 0.5 * 7)::DOUBLE / n AS per_line FROM t
), item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes
  WHERE trim(barcode) <> '' AND parent IS NOT NULL GROUP BY barcode
), names AS (
  SELECT item_code, MIN(item_name) AS item_name FROM catalog_items GROUP BY item_code
), cost AS (
  SELECT item_code, AVG(valuation_rate::DOUBLE) AS avg_cost FROM valuation_ledger
  WHERE warehouse = 'Основной - СТ' AND company = 'ТК Северная Торговля'
    AND creation BETWEEN TIMESTAMP '2022-03-01 00:00:00' AND TIMESTAMP '2022-03-31 00:00:00'
    AND modified BETWEEN TIMESTAMP '2022-03-01 00:00:00' AND TIMESTAMP '2022-03-31 00:00:00'
  GROUP BY item_code
), costed AS (
  SELECT s.rrd_id, s.barcode, COALESCE(b.item_code, '0') AS item_code, COALESCE(nm.item_name, '0') AS item_name,
         s.quantity, s.for_pay::DOUBLE AS for_pay, s.sale_dt,
         COALESCE(c.avg_cost, 0) - (SELECT per_line FROM overhead) AS amount_purchases
  FROM sales s
  LEFT JOIN item_of b ON b.barcode = s.barcode
  LEFT JOIN names nm ON nm.item_code = b.item_code
  LEFT JOIN cost c ON c.item_code = b.item_code
)
SELECT rrd_id, barcode, item_code, item_name, quantity, for_pay, sale_dt, amount_purchases,
       for_pay - amount_purchases AS net_profit
FROM costed
