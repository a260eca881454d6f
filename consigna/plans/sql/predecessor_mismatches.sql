-- Fields in which a non-commission invoice differs from a sales order its lines name.
WITH pairs AS (
  SELECT DISTINCT i.name AS invoice, l.sales_order,
    i.customer AS ic, i.company AS ico, i.project AS ip, i.currency AS icu,
    o.customer AS oc, o.company AS oco, o.project AS op, o.currency AS ocu
  FROM trade_headers i JOIN trade_lines l ON l.parent = i.name JOIN trade_headers o ON o.name = l.sales_order
  WHERE i.doc_type = 'Sales Invoice' AND COALESCE(i.agreement_type, '') <> 'Commission'
    AND trim(l.sales_order) <> ''
)
SELECT invoice, sales_order, 'customer' AS field FROM pairs WHERE ic IS DISTINCT FROM oc
UNION ALL SELECT invoice, sales_order, 'company' FROM pairs WHERE ico IS DISTINCT FROM oco
UNION ALL SELECT invoice, sales_order, 'project' FROM pairs WHERE ip IS DISTINCT FROM op
UNION ALL SELECT invoice, sales_order, 'currency' FROM pairs WHERE icu IS DISTINCT FROM ocu
