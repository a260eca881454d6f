-- Units to ship per item and marketplace warehouse: 44 days of sales less the stock there, the emptiest warehouse first.
WITH items AS (SELECT barcode, MIN(parent) AS item_code FROM item_barcodes GROUP BY 1),
sold AS (
  SELECT item_code, warehouse_name, SUM(quantity) AS sold_qty
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY last_change_date_and_time DESC, is_storno DESC) AS rn FROM sale_feed)
  JOIN items USING (barcode)
  WHERE rn = 1 AND sale_id LIKE 'S%' AND is_storno = 0 AND date >= '2023-12-02' AND date < '2024-01-01' AND warehouse_name IS NOT NULL
  GROUP BY 1, 2
), rows AS (SELECT DISTINCT * FROM stock_snapshots WHERE barcode IS NOT NULL),
newest AS (
  SELECT *, RANK() OVER (PARTITION BY barcode, warehouse_name ORDER BY last_change_date DESC, extract_date DESC) AS age FROM rows
), held AS (
  SELECT item_code, warehouse_name, SUM(quantity) AS stock_qty FROM newest JOIN items USING (barcode) WHERE age = 1 GROUP BY 1, 2
), own AS (
  SELECT item_code, FLOOR(SUM(COALESCE(actual_qty, 0))) AS available FROM valuation_ledger
  WHERE NOT is_cancelled AND warehouse = 'Основной - СТ' AND company = 'ТК Северная Торговля' GROUP BY 1
), needs AS (
  SELECT item_code, warehouse_name, sold_qty, COALESCE(stock_qty, 0) AS stock_qty,
    CEIL((sold_qty * 44 - COALESCE(stock_qty, 0) * 30) / 30.0::DOUBLE) AS need_qty
  FROM sold LEFT JOIN held USING (item_code, warehouse_name)
), queue AS (
  SELECT *, COALESCE(SUM(need_qty) OVER (PARTITION BY item_code ORDER BY stock_qty::DOUBLE / sold_qty, warehouse_name
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM needs WHERE sold_qty > 0 AND need_qty > 0
)
SELECT item_code, warehouse_name, sold_qty::BIGINT AS sold_qty, stock_qty::BIGINT AS stock_qty, need_qty::BIGINT AS need_qty,
  GREATEST(LEAST(need_qty, COALESCE(available, 0) - before), 0)::BIGINT AS ship_qty
FROM queue LEFT JOIN own USING (item_code)
