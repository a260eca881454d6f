-- Monthly SALE units of eleven named warehouses over 2022.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name = 'Продажа'
)
SELECT p.period_start,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Коледино'), 0)::BIGINT AS koledino,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Подольск'), 0)::BIGINT AS podolsk,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Пушкино'), 0)::BIGINT AS pushkino,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Электросталь'), 0)::BIGINT AS elektrostal,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Домодедово'), 0)::BIGINT AS domodedovo,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Краснодар'), 0)::BIGINT AS krasnodar,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Екатеринбург'), 0)::BIGINT AS yekaterinburg,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Хабаровск'), 0)::BIGINT AS khabarovsk,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Санкт-Петербург'), 0)::BIGINT AS piter,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Казань'), 0)::BIGINT AS kazan,
  COALESCE(SUM(l.quantity) FILTER (WHERE l.office_name = 'Новосибирск'), 0)::BIGINT AS novosibirsk
FROM periods p
LEFT JOIN lines l ON l.sale_dt >= p.period_start::TIMESTAMP AND l.sale_dt <= p.period_end::TIMESTAMP
GROUP BY p.period_start
