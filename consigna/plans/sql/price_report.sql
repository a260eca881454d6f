-- The pricing report with a target profit of 200 and 2023 sales.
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
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY last_change_date_and_time DESC, is_storno DESC) AS rn
    FROM sale_feed) WHERE rn = 1
), arts AS (
  SELECT DISTINCT supplier_article, split_part(supplier_article, '/', 1) AS article FROM price_listings
), volume AS (
  SELECT a.supplier_article,
    COALESCE((SELECT SUM(s.quantity) FROM latest s WHERE s.supplier_article = a.article
              AND s.date >= TIMESTAMP '2023-01-01 00:00:00' AND s.date <= TIMESTAMP '2023-12-31 00:00:00'), 0)::BIGINT AS number_of_sales,
    COALESCE((SELECT SUM(k.quantity) FROM stock_snapshots k WHERE k.supplier_article = a.article), 0)::BIGINT AS remains
  FROM arts a
), a AS (
  SELECT *, CASE WHEN ok AND f <> 100 AND (p) <> 100 AND (lp) <> 0 THEN 100 - (200 + 2 * s + c) * 100 / (100 - f) * 100 / (100 - (p)) * 100 / (lp) END AS agreed FROM x WHERE remainder_goods >= 0
), b AS (
  SELECT *, lp - lp * (CASE WHEN agreed IS NULL OR agreed = 0 THEN 0 ELSE agreed END) / 100 AS nx,
         (lp - lp * d / 100) - (lp - lp * d / 100) * p / 100 AS cur FROM a
), report AS (
  SELECT b.nm_id, NOT b.ok AS missing_tariff, b.lp AS standard_price,
    CASE WHEN b.ok THEN b.cur - b.cur * b.f / 100 - b.c - 2 * b.s END AS current_net_profit,
    b.agreed AS agreed_discount,
    CASE WHEN b.ok THEN b.nx END AS new_price_discounts,
    CASE WHEN b.ok THEN b.nx - b.nx * b.f / 100 - b.c - 2 * b.s END AS new_net_profit,
    v.number_of_sales, v.remains
  FROM b LEFT JOIN volume v ON v.supplier_article = b.supplier_article
)
SELECT * FROM report
