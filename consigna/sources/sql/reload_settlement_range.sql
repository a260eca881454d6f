-- Ad hoc settlement table after reloading the first quarter of 2022 by settlement date.
SELECT DISTINCT ON (rrd_id) rrd_id, rr_dt, barcode, quantity, for_pay FROM settlement_lines
WHERE rr_dt BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
