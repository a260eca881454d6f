WITH link AS (
  SELECT l.parent AS invoice, l.delivery_note, l.item_code, l.uom, l.conversion_factor, i.customer, i.company, i.project, i.currency,
    d.customer AS c2, d.company AS o2, d.project AS p2, d.currency AS u2
  FROM trade_lines l JOIN trade_headers i ON i.name = l.parent AND i.doc_type = 'Sales Invoice' AND i.agreement_type IS DISTINCT FROM 'Commission'
  JOIN trade_headers d ON d.name = l.delivery_note AND d.doc_type = 'Delivery Note'
), note AS (
  SELECT parent, item_code, uom, conversion_factor FROM trade_lines
)
SELECT DISTINCT invoice, delivery_note, '' AS item_code, field FROM (
  SELECT invoice, delivery_note, UNNEST([CASE WHEN customer IS DISTINCT FROM c2 THEN 'customer' END, CASE WHEN company IS DISTINCT FROM o2 THEN 'company' END,
    CASE WHEN project IS DISTINCT FROM p2 THEN 'project' END, CASE WHEN currency IS DISTINCT FROM u2 THEN 'currency' END]) AS field FROM link)
WHERE field IS NOT NULL
UNION ALL
SELECT DISTINCT invoice, delivery_note, item_code, field FROM (
  SELECT invoice, delivery_note, item_code, UNNEST(CASE
    WHEN NOT EXISTS (SELECT 1 FROM note n WHERE n.parent = k.delivery_note AND n.item_code = k.item_code) THEN ['item_code']
    ELSE [CASE WHEN NOT EXISTS (SELECT 1 FROM note n WHERE n.parent = k.delivery_note AND n.item_code = k.item_code AND n.uom IS NOT DISTINCT FROM k.uom) THEN 'uom' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM note n WHERE n.parent = k.delivery_note AND n.item_code = k.item_code
        AND n.conversion_factor IS NOT DISTINCT FROM k.conversion_factor) THEN 'conversion_factor' END] END) AS field
  FROM link k)
WHERE field IS NOT NULL
