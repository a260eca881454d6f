-- Monthly storage cost over 2022: the first day's snapshot, and every snapshot day of the month.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
), tariff AS (
  SELECT subject, CASE WHEN COUNT(*) = 1 THEN MIN(cost_storage) END AS rate FROM subject_tariffs GROUP BY subject
), costed AS (
  SELECT s.last_change_date, s.quantity_full * COALESCE(t.rate::DOUBLE, 0.03) AS cost_storage
  FROM stock s LEFT JOIN tariff t ON t.subject = s.subject
)
SELECT p.period_start,
  COALESCE(SUM(c.cost_storage) FILTER (WHERE c.last_change_date = p.period_start), 0)::DOUBLE AS cost_storage,
  COALESCE(SUM(c.cost_storage), 0)::DOUBLE AS corrected_storage
FROM periods p LEFT JOIN costed c ON c.last_change_date BETWEEN p.period_start AND p.period_end
GROUP BY p.period_start
