WITH newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest USING (last_change_date, extract_date)
), item AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE TRIM(barcode) <> '' GROUP BY 1
), costed AS (
  SELECT s.last_change_date, s.quantity_full, (
    SELECT v.valuation_rate::DOUBLE FROM valuation_ledger v
    WHERE v.item_code = i.item_code AND v.warehouse = 'Основной - СТ' AND v.company = 'ТК Северная Торговля' AND v.creation < s.last_change_date
    ORDER BY v.creation DESC, v.modified DESC, v.name DESC LIMIT 1) AS cost
  FROM stock s LEFT JOIN item i USING (barcode)
)
SELECT last_change_date, SUM(quantity_full)::BIGINT AS units, COALESCE(SUM(quantity_full * cost), 0)::DOUBLE AS stock_value,
  COALESCE(SUM(quantity_full) FILTER (cost IS NULL), 0)::BIGINT AS uncosted_units
FROM costed GROUP BY 1
