-- Units sold in 2023 and stock over all snapshots, per listing article.
WITH latest AS (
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
)
SELECT * FROM volume
