-- Unbilled remainder of every line of a submitted commission statement.
SELECT l.name AS line, h.name AS statement, l.item_code,
  (CASE WHEN l.rate <> 0 AND COALESCE(l.billed_amt, 0) <> 0 THEN (l.amount - COALESCE(l.billed_amt, 0)) / l.rate
        ELSE l.qty - COALESCE(l.returned_qty, 0) END)::DOUBLE AS qty,
  (l.amount - COALESCE(l.billed_amt, 0))::DOUBLE AS amount,
  ((l.amount - COALESCE(l.billed_amt, 0)) * h.conversion_rate)::DOUBLE AS base_amount,
  l.award::DOUBLE AS award
FROM trade_lines l JOIN trade_headers h ON h.name = l.parent
WHERE h.doc_type = 'Commission Agent Report' AND h.docstatus = 1 AND l.qty <> 0
  AND (l.base_amount = 0 OR abs(COALESCE(l.billed_amt, 0)) < abs(l.amount))
