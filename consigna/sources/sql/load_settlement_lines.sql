-- Stored settlement table after loading all landed lines into an empty table.
SELECT DISTINCT ON (rrd_id) rrd_id, rr_dt, barcode, supplier_oper_name, quantity, for_pay FROM settlement_lines
