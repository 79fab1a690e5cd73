SELECT source_id, max(p.seq) AS seq, arg_max(p.raw, p.seq) AS raw, count(*) AS record_count,
       count(DISTINCT p.raw) AS text_count
FROM parsed_rows p WHERE model = 'sale.order.line' AND source_id IS NOT NULL GROUP BY source_id
