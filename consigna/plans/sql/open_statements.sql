-- Commission statements not cancelled, with billing status and paid indicator.
SELECT DISTINCT name,
  CASE WHEN billing_status IS NULL OR trim(billing_status) = '' THEN 'Not Billed' ELSE billing_status END AS billing_status,
  CASE WHEN per_billed >= 100 THEN 'Paid' ELSE 'Not Paid' END AS indicator
FROM trade_headers WHERE doc_type = 'Commission Agent Report' AND docstatus < 2
