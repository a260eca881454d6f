-- Automatic write-offs of sales invoices that ask for them.
WITH w AS (
  SELECT name, conversion_rate,
    round(grand_total - COALESCE(paid_amount, 0) - COALESCE(total_advance, 0), 2) AS amount
  FROM trade_headers
  WHERE doc_type = 'Sales Invoice' AND COALESCE(write_off_outstanding_amount_automatically, FALSE)
)
SELECT name, amount::DOUBLE AS write_off_amount, round(amount * conversion_rate, 2)::DOUBLE AS base_write_off_amount FROM w
