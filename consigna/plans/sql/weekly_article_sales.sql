-- Weekly SALE units and revenue per normalised brand and article, with return line counts.
WITH lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name IN ('Продажа', 'Возврат')
), k AS (
  SELECT lower(trim(replace(brand_name, chr(160), ' '))) AS brand,
         COALESCE(split_part(sa_name, '/', 1), 'unknown') AS article,
         date_trunc('week', sale_dt::DATE)::DATE AS week, *
  FROM lines
)
SELECT brand, article, week,
  COALESCE(SUM(quantity) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::BIGINT AS units,
  COALESCE(SUM(retail_price_withdisc_rub) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::DOUBLE AS revenue,
  COUNT(*) FILTER (WHERE supplier_oper_name = 'Возврат')::BIGINT AS returns
FROM k GROUP BY brand, article, week
HAVING COUNT(*) FILTER (WHERE supplier_oper_name = 'Продажа') > 0
