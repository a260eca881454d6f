-- Book quantity of consigned goods against the stock the marketplace reports, per item.
WITH l AS (
  SELECT h.doc_type, h.is_return, l.item_code, l.qty FROM trade_lines l JOIN trade_headers h ON h.name = l.parent
  WHERE h.docstatus = 1 AND h.agreement_type = 'Commission' AND h.transaction_date <= DATE '2023-12-31'
), book AS (
  SELECT item_code, SUM(qty) FILTER (doc_type = 'Sales Order') - COALESCE(SUM(qty) FILTER (doc_type = 'Commission Agent Report'), 0)
    - abs(COALESCE(SUM(qty) FILTER (doc_type = 'Delivery Note' AND is_return), 0)) AS q
  FROM l GROUP BY 1 HAVING COUNT(*) FILTER (doc_type = 'Sales Order') > 0
), day AS (
  SELECT * FROM (SELECT DISTINCT * FROM stock_snapshots WHERE barcode IS NOT NULL)
  QUALIFY RANK() OVER (PARTITION BY barcode, warehouse_name ORDER BY last_change_date DESC, extract_date DESC) = 1
), item AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE TRIM(barcode) <> '' GROUP BY 1
), market AS (
  SELECT COALESCE(item_code, '0') AS item_code, SUM(quantity_full) AS q FROM day LEFT JOIN item USING (barcode) GROUP BY 1
)
SELECT item_code, COALESCE(book.q, 0)::DOUBLE AS book_qty, COALESCE(market.q, 0)::BIGINT AS market_qty,
  COALESCE(market.q, 0)::DOUBLE - COALESCE(book.q, 0)::DOUBLE AS difference
FROM book FULL JOIN market USING (item_code)
