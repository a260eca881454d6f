-- Packing slip items that take the packed total above the quantity due, with the advised limit.
WITH sl AS (
  SELECT s.name AS slip, s.delivery_note AS delivery, s.from_case_no, s.to_case_no, l.item_code, l.qty, l.idx
  FROM trade_headers s JOIN trade_lines l ON l.parent = s.name
  WHERE s.doc_type = 'Packing Slip' AND s.docstatus IN (0, 1)
), last AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY slip, item_code ORDER BY idx DESC) AS rn FROM sl) WHERE rn = 1
), due AS (
  SELECT h.name AS delivery, l.item_code, SUM(l.qty) AS due
  FROM trade_headers h JOIN trade_lines l ON l.parent = h.name WHERE h.doc_type = 'Delivery Note' GROUP BY 1, 2
), x AS (
  SELECT t.slip, t.item_code, t.to_case_no - t.from_case_no + 1 AS cases, t.qty,
    COALESCE((SELECT SUM(o.qty * (abs(o.to_case_no - o.from_case_no) + 1)) FROM sl o
              WHERE o.delivery = t.delivery AND o.item_code = t.item_code
                AND o.from_case_no IS DISTINCT FROM t.from_case_no), 0) AS others,
    COALESCE(d.due, 0) AS due
  FROM last t LEFT JOIN due d ON d.delivery = t.delivery AND d.item_code = t.item_code
)
SELECT slip, item_code, (qty * cases + others)::DOUBLE AS packed_total, due::DOUBLE AS due,
  ((due - others) / cases + 1)::DOUBLE AS "limit"
FROM x WHERE cases <> 0 AND qty * cases + others > due
