-- Stored stock after a load: newest extract per day, each row once, with its storage cost.
WITH newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
), tariff AS (
  SELECT subject, CASE WHEN COUNT(*) = 1 THEN MIN(cost_storage) END AS rate FROM subject_tariffs GROUP BY subject
)
SELECT s.last_change_date, s.extract_date, s.barcode, s.warehouse_name, s.nm_id, s.quantity, s.quantity_full,
  s.subject, s.quantity_full * COALESCE(t.rate::DOUBLE, 0.03) AS cost_storage
FROM stock s LEFT JOIN tariff t ON t.subject = s.subject
