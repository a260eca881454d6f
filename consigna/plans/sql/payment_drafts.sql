-- Draft payments of submitted commission statements not yet billed.
WITH s AS (
  SELECT *, CASE WHEN base_rounded_total IS NULL OR base_rounded_total = 0 THEN base_grand_total
                 ELSE base_rounded_total END - COALESCE(advance_paid, 0) AS outstanding
  FROM trade_headers
  WHERE doc_type = 'Commission Agent Report' AND docstatus = 1 AND round(per_billed, 2) <= 0
)
SELECT name, outstanding::DOUBLE AS outstanding, abs(outstanding)::DOUBLE AS paid_amount,
  (CASE WHEN currency = 'RUB' THEN abs(outstanding) ELSE abs(outstanding) * conversion_rate END)::DOUBLE AS received_amount
FROM s
