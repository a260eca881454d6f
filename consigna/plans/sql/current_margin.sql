-- Current prices after site discount and promo code, and net profit per unit, of every listing.
WITH item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE trim(barcode) <> '' GROUP BY barcode
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_code ORDER BY creation DESC, name DESC) AS rn,
         MAX(modified) OVER (PARTITION BY item_code) AS max_modified
  FROM valuation_ledger
), cost AS (
  SELECT item_code, CASE WHEN modified = max_modified AND warehouse = 'Основной - СТ' AND company = 'ТК Северная Торговля'
                         THEN valuation_rate::DOUBLE ELSE 0 END AS cost
  FROM ranked WHERE rn = 1
), tariff AS (
  SELECT subject, COUNT(*) AS n, MIN(wb_percentage_remuneration) AS f, MIN(cost) AS s
  FROM subject_tariffs GROUP BY subject
), x AS (
  SELECT l.*, l.current_retail_price::DOUBLE AS lp, l.current_discount_site AS d,
         l.current_promo_code_discount AS p, COALESCE(c.cost, 0) AS c,
         COALESCE(t.n = 1, FALSE) AS ok, CASE WHEN t.n = 1 THEN t.f END AS f, CASE WHEN t.n = 1 THEN t.s END AS s
  FROM price_listings l
  LEFT JOIN item_of b ON b.barcode = l.last_barcode
  LEFT JOIN cost c ON c.item_code = b.item_code
  LEFT JOIN tariff t ON t.subject = l.subject
), y AS (
  SELECT *, lp - lp * d / 100 AS a1 FROM x
), z AS (
  SELECT *, a1 - a1 * p / 100 AS a2 FROM y
)
SELECT nm_id, lp AS standard_price,
  CASE WHEN ok THEN a1 END AS current_price_discounts,
  CASE WHEN ok THEN a2 END AS current_price_disc_promo_code,
  CASE WHEN ok THEN a2 - a2 * f / 100 - c - 2 * s END AS current_net_profit
FROM z
