-- Charged and expected commission and delivery per settlement report and subject.
WITH l AS (
  SELECT * FROM (SELECT DISTINCT ON (rrd_id) * FROM settlement_lines) WHERE supplier_oper_name IN ('Продажа', 'Логистика')
), s AS (
  SELECT realizationreport_id, subject_name, COALESCE(SUM(quantity) FILTER (supplier_oper_name = 'Продажа'), 0)::BIGINT AS units,
    COALESCE(SUM(retail_commission) FILTER (supplier_oper_name = 'Продажа'), 0)::DOUBLE AS commission_charged,
    COALESCE(SUM(retail_price_withdisc_rub) FILTER (supplier_oper_name = 'Продажа'), 0)::DOUBLE AS price,
    COALESCE(SUM(delivery_rub) FILTER (supplier_oper_name = 'Логистика'), 0)::DOUBLE AS delivery_charged
  FROM l GROUP BY 1, 2
), t AS (
  SELECT subject, MIN(wb_percentage_remuneration)::DOUBLE AS fee, MIN(cost)::DOUBLE AS cost FROM subject_tariffs GROUP BY 1 HAVING COUNT(*) = 1
)
SELECT realizationreport_id, subject_name, units, commission_charged, fee / 100 * price AS commission_expected, delivery_charged,
  2 * cost * units AS delivery_expected, commission_charged + delivery_charged - fee / 100 * price - 2 * cost * units AS overcharge
FROM s LEFT JOIN t ON t.subject = s.subject_name
