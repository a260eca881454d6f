-- Latest unit cost of every ledger item: the report's rule and the corrected one.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_code ORDER BY creation DESC, name DESC) AS rn,
         MAX(modified) OVER (PARTITION BY item_code) AS max_modified
  FROM valuation_ledger
), here AS (
  SELECT item_code, valuation_rate::DOUBLE AS rate,
         ROW_NUMBER() OVER (PARTITION BY item_code ORDER BY creation DESC, modified DESC, name DESC) AS rn
  FROM valuation_ledger WHERE warehouse = 'Основной - СТ' AND company = 'ТК Северная Торговля'
)
SELECT r.item_code,
  CASE WHEN r.modified = r.max_modified AND r.warehouse = 'Основной - СТ' AND r.company = 'ТК Северная Торговля'
       THEN r.valuation_rate::DOUBLE ELSE 0 END AS cost,
  COALESCE(h.rate, 0)::DOUBLE AS corrected_cost
FROM ranked r LEFT JOIN here h ON h.item_code = r.item_code AND h.rn = 1
WHERE r.rn = 1
