-- Packing slip items that are not on the delivery note the slip names.
SELECT DISTINCT s.name AS slip, s.delivery_note AS delivery, l.item_code
FROM trade_headers s JOIN trade_lines l ON l.parent = s.name
WHERE s.doc_type = 'Packing Slip' AND NOT EXISTS (
  SELECT 1 FROM trade_headers d JOIN trade_lines dl ON dl.parent = d.name
  WHERE d.doc_type = 'Delivery Note' AND d.name = s.delivery_note AND dl.item_code = l.item_code)
