-- Per delivery note and item: quantity due and units packed on draft and submitted packing slips.
WITH due AS (
  SELECT h.name AS delivery, l.item_code, SUM(l.qty) AS due
  FROM trade_headers h JOIN trade_lines l ON l.parent = h.name WHERE h.doc_type = 'Delivery Note' GROUP BY 1, 2
), packed AS (
  SELECT s.delivery_note AS delivery, l.item_code, SUM(l.qty * (abs(s.to_case_no - s.from_case_no) + 1)) AS packed
  FROM trade_headers s JOIN trade_lines l ON l.parent = s.name
  WHERE s.doc_type = 'Packing Slip' AND s.docstatus IN (0, 1) GROUP BY 1, 2
)
SELECT d.delivery, d.item_code, d.due::DOUBLE AS due, COALESCE(p.packed, 0)::DOUBLE AS packed
FROM due d LEFT JOIN packed p USING (delivery, item_code)
