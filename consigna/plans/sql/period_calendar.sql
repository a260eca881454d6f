WITH span AS (
  SELECT MIN(sale_dt)::DATE AS f, MAX(sale_dt)::DATE AS l FROM settlement_lines
), starts AS (
  SELECT 'weekly' AS grain, UNNEST(generate_series(date_trunc('week', f), l, INTERVAL 7 DAY))::DATE AS s, INTERVAL 7 DAY AS step, l FROM span
  UNION ALL SELECT 'monthly', UNNEST(generate_series(date_trunc('month', f), l, INTERVAL 1 MONTH))::DATE, INTERVAL 1 MONTH, l FROM span
  UNION ALL SELECT 'quarterly', UNNEST(generate_series(date_trunc('month', f), l, INTERVAL 3 MONTH))::DATE, INTERVAL 3 MONTH, l FROM span
  UNION ALL SELECT 'yearly', UNNEST(generate_series(date_trunc('year', f), l, INTERVAL 1 YEAR))::DATE, INTERVAL 1 YEAR, l FROM span
), periods AS (
  SELECT grain, s AS period_start, LEAST((s + step - INTERVAL 1 DAY)::DATE, l) AS e FROM starts
)
SELECT grain, period_start, e AS period_end, CASE grain
    WHEN 'weekly' THEN 'Week ' || week(e) || ' ' || isoyear(e)
    WHEN 'monthly' THEN strftime(e, '%b %Y')
    WHEN 'quarterly' THEN 'Quarter ' || quarter(e) || ' ' || year(e)
    ELSE year(e)::VARCHAR END AS label
FROM periods
