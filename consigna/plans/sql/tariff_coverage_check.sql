-- Listings whose subject has no tariff row or several.
WITH t AS (SELECT subject, COUNT(*) AS n FROM subject_tariffs GROUP BY subject)
SELECT l.nm_id, l.subject, l.last_barcode,
  CASE WHEN t.n IS NULL THEN 'missing' ELSE 'ambiguous' END AS reason
FROM price_listings l LEFT JOIN t ON t.subject = l.subject
WHERE t.n IS NULL OR t.n > 1
