-- One external project per submitted commission statement.
SELECT name AS project_name, 'External' AS project_type, customer, base_grand_total::DOUBLE AS estimated_costing
FROM trade_headers WHERE doc_type = 'Commission Agent Report' AND docstatus = 1
