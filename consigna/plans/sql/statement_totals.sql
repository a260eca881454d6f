-- Agent's fee and the principal due to the seller of every commission statement.
WITH per AS (
  SELECT parent, SUM(COALESCE(award, 0)) AS fee, SUM(qty * rate) AS amount FROM trade_lines GROUP BY parent
)
SELECT h.name, COALESCE(p.fee, 0)::DOUBLE AS fee, (-COALESCE(p.fee, 0))::DOUBLE AS commission_charge,
  (COALESCE(p.amount, 0) - COALESCE(p.fee, 0))::DOUBLE AS amount_principal,
  (COALESCE(p.fee, 0)::DOUBLE * h.conversion_rate::DOUBLE) AS base_fee,
  ((COALESCE(p.amount, 0) - COALESCE(p.fee, 0))::DOUBLE * h.conversion_rate::DOUBLE) AS base_amount_principal
FROM trade_headers h LEFT JOIN per p ON p.parent = h.name
WHERE h.doc_type = 'Commission Agent Report'
