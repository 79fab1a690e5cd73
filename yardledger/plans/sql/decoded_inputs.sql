-- Common table expressions shared by the other statements.
extract_rows AS (
    SELECT 'sale.order' AS model, 'erp_orders' AS source_table, seq, raw FROM erp_orders
    UNION ALL SELECT 'sale.order.line', 'erp_order_lines', seq, raw FROM erp_order_lines
    UNION ALL SELECT 'stock.quant', 'erp_quants', seq, raw FROM erp_quants
    UNION ALL SELECT 'product.product', 'erp_products', seq, raw FROM erp_products
    UNION ALL SELECT 'stock.location', 'erp_locations', seq, raw FROM erp_locations
), parsed_rows AS (
    SELECT *, CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(doc ->> '$.id' AS BIGINT) END AS source_id
    FROM (SELECT *, try_cast(raw AS JSON) AS doc FROM extract_rows)
), field_types (model, field, kind, max_length) AS (
    VALUES
        ('sale.order', 'name', 'text', 100),
        ('sale.order', 'partner_id', 'pair', 255),
        ('sale.order', 'state', 'text', 50),
        ('sale.order', 'date_order', 'date', NULL),
        ('sale.order', 'picking_ids', 'ids', NULL),
        ('sale.order', 'amount_untaxed', 'number', NULL),
        ('sale.order', 'amount_tax', 'number', NULL),
        ('sale.order', 'amount_total', 'number', NULL),
        ('sale.order', 'write_date', 'text', 50),
        ('sale.order.line', 'order_id', 'pair', 100),
        ('sale.order.line', 'product_id', 'product', 255),
        ('sale.order.line', 'product_uom_qty', 'number', NULL),
        ('sale.order.line', 'price_unit', 'number', NULL),
        ('sale.order.line', 'price_subtotal', 'number', NULL),
        ('sale.order.line', 'write_date', 'text', 50),
        ('stock.quant', 'product_id', 'product', 255),
        ('stock.quant', 'location_id', 'pair', 255),
        ('stock.quant', 'quantity', 'number', NULL),
        ('stock.quant', 'reserved_quantity', 'number', NULL),
        ('stock.quant', 'write_date', 'text', 50),
        ('product.product', 'standard_price', 'number', NULL),
        ('stock.location', 'usage', 'text', NULL),
        ('stock.location', 'location_id', 'pair', NULL)
), field_json AS (
    SELECT model, seq, field, kind, max_length, doc -> ('$.' || field) AS value,
           json_type(value) AS value_type, value ->> '$' AS content,
           coalesce(value::VARCHAR, 'null')
               IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') AS unset
    FROM parsed_rows JOIN field_types USING (model)
    WHERE source_id IS NOT NULL
), field_readings AS (
    SELECT *,
           if(unset, '', content) AS text,
           CASE WHEN unset THEN 0.0
                WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN try_cast(content AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                THEN try_cast(content AS TIMESTAMP) END AS moment,
           CASE WHEN unset THEN []::BIGINT[]
                WHEN regexp_full_match(value::VARCHAR, '\[-?\d+(,-?\d+)*\]')
                THEN try_cast(value AS BIGINT[]) END AS ids,
           CASE WHEN unset THEN 0
                WHEN regexp_full_match(value::VARCHAR, '\[-?\d+(,"([^"\\]|\\.)*")?\]')
                THEN try_cast(value ->> '$[0]' AS BIGINT) END AS target_id,
           coalesce(value ->> '$[1]', '') AS label,
           regexp_extract(label, '(?s)^\[_*(.*?)_*\]_*(.*?)_*$'.replace(
               '_', '[\pZ\t-\r\x1c-\x1f\x85]'), ['code', 'name']) AS parts
    FROM field_json
), field_values AS (
    SELECT *, parts.code AS product_code, if(label LIKE '[%]%', parts.name, label) AS product_name,
           CASE kind WHEN 'text' THEN true WHEN 'number' THEN number IS NOT NULL
                     WHEN 'date' THEN moment IS NOT NULL WHEN 'ids' THEN ids IS NOT NULL
                     ELSE target_id IS NOT NULL END AS fits,
           CASE kind WHEN 'text' THEN length(text) > max_length
                     WHEN 'pair' THEN length(label) > max_length
                     WHEN 'product' THEN length(product_name) > max_length
                                         OR length(product_code) > 100 END AS too_long
    FROM field_readings
), decoded_rows AS (
    SELECT model, source_table, seq, raw, source_id, f.* EXCLUDE (model, seq),
           CASE WHEN source_id IS NULL THEN 'unreadable'
                WHEN bad_field IS NOT NULL THEN 'bad_value'
                WHEN long_field IS NOT NULL THEN 'too_long' END AS fault
    FROM parsed_rows LEFT JOIN (
        SELECT model, seq,
               min(field) FILTER (NOT fits) AS bad_field,
               min(field) FILTER (fits AND too_long) AS long_field,
               max(text) FILTER (field = 'name') AS name,
               max(text) FILTER (field = 'state') AS state,
               max(text) FILTER (field = 'usage') AS usage,
               max(text) FILTER (field = 'write_date') AS source_write_date,
               max(moment) FILTER (field = 'date_order') AS date_order,
               max(ids) FILTER (field = 'picking_ids') AS picking_ids,
               max(target_id) FILTER (field = 'partner_id') AS partner_id,
               max(label) FILTER (field = 'partner_id') AS partner_name,
               max(target_id) FILTER (field = 'order_id') AS order_id,
               max(target_id) FILTER (field = 'order_id' AND NOT unset) AS named_order,
               max(target_id) FILTER (field = 'location_id' AND NOT unset) AS named_location,
               max(target_id) FILTER (field = 'product_id' AND NOT unset) AS named_product,
               max(label) FILTER (field = 'order_id') AS order_name,
               max(target_id) FILTER (field = 'location_id') AS location_id,
               max(label) FILTER (field = 'location_id') AS location_name,
               max(target_id) FILTER (field = 'product_id') AS product_id,
               max(label) FILTER (field = 'product_id') AS product_label,
               max(product_name) FILTER (field = 'product_id') AS product_name,
               max(product_code) FILTER (field = 'product_id') AS product_code,
               max(number) FILTER (field = 'amount_untaxed') AS amount_untaxed,
               max(number) FILTER (field = 'amount_tax') AS amount_tax,
               max(number) FILTER (field = 'amount_total') AS amount_total,
               max(number) FILTER (field = 'product_uom_qty') AS qty,
               max(number) FILTER (field = 'price_unit') AS price_unit,
               max(number) FILTER (field = 'price_subtotal') AS price_subtotal,
               max(number) FILTER (field = 'quantity') AS quantity,
               max(number) FILTER (field = 'reserved_quantity') AS reserved_quantity,
               max(number) FILTER (field = 'standard_price') AS standard_price
        FROM field_values GROUP BY model, seq
    ) f USING (model, seq)
), current_rows AS (
    FROM decoded_rows WHERE fault IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY model, source_id)
), unit_costs AS (
    SELECT source_id AS product_id, standard_price AS cost
    FROM current_rows WHERE model = 'product.product'
), order_rows AS (
    SELECT *, coalesce(picking_ids[1], 0) AS picking_id, (state != 'cancel') IS TRUE AS fetched
    FROM decoded_rows WHERE model = 'sale.order'
), line_rows AS (
    SELECT d.*, coalesce(c.cost, 0.0) AS cost,
           (named_order IN (SELECT source_id FROM order_rows WHERE fetched)) IS TRUE AS fetched
    FROM decoded_rows d LEFT JOIN unit_costs c ON c.product_id = named_product
    WHERE model = 'sale.order.line'
), quant_rows AS (
    SELECT *, (named_location IN (SELECT source_id FROM decoded_rows WHERE usage = 'internal'))
              IS TRUE AS fetched
    FROM decoded_rows WHERE model = 'stock.quant'
), marked_rows AS (
    SELECT 'sale_order' AS table_name, * FROM order_rows
    UNION ALL BY NAME SELECT 'sale_order_line' AS table_name, * FROM line_rows
    UNION ALL BY NAME SELECT 'inventory_stock' AS table_name, * FROM quant_rows
), batch_rows AS (
    SELECT *, TIMESTAMP '2024-07-01' AS synced_at FROM marked_rows WHERE fetched AND fault IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY table_name, source_id)
), order_batch AS (
    FROM batch_rows WHERE table_name = 'sale_order'
), line_batch AS (
    FROM batch_rows WHERE table_name = 'sale_order_line'
), stock_batch AS (
    FROM batch_rows WHERE table_name = 'inventory_stock'
), synced_orders AS (
    SELECT *, 'keep' AS action FROM stored_orders ANTI JOIN order_batch USING (source_id)
    UNION ALL
    SELECT coalesce(s.id, (SELECT coalesce(max(id), 0) FROM stored_orders)
                          + row_number() OVER (PARTITION BY s.id ORDER BY source_id)),
           source_id, b.name, b.partner_id, b.partner_name, b.state, b.date_order, b.picking_id,
           b.amount_untaxed, b.amount_tax, b.amount_total, b.source_write_date, b.synced_at,
           if(s.id IS NULL, 'insert', 'update')
    FROM order_batch b LEFT JOIN stored_orders s USING (source_id)
), synced_lines AS (
    SELECT *, 'keep' AS action FROM stored_order_lines ANTI JOIN line_batch USING (source_id)
    UNION ALL
    SELECT source_id, order_id, order_name, product_id, product_name, product_code, qty, price_unit,
           cost, price_subtotal, source_write_date, synced_at,
           if(source_id IN (SELECT source_id FROM stored_order_lines), 'update', 'insert')
    FROM line_batch
), synced_stock AS (
    SELECT *, 'keep' AS action FROM stored_stock ANTI JOIN stock_batch USING (source_id)
    UNION ALL
    SELECT source_id, product_id, product_name, product_code, location_id, location_name, quantity,
           reserved_quantity, source_write_date, synced_at,
           if(source_id IN (SELECT source_id FROM stored_stock), 'update', 'insert')
    FROM stock_batch
), request_rows AS (
    SELECT *, try_cast(body AS JSON) AS doc,
           CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                WHEN json_type(doc) != 'OBJECT' THEN 'not_an_object' END AS body_fault
    FROM (SELECT 'arrival' AS endpoint, * FROM arrival_requests
          UNION ALL SELECT 'notice', * FROM notice_requests)
), request_fields AS (
    SELECT endpoint, event_id, received_at, body_fault, texts[1] AS order_id, texts[2] AS rfid_tag,
           texts[3] AS gas_type, texts[4] AS license_plate, texts[5] AS company,
           list_max([length(text) FOR text IN texts]) AS longest
    FROM (SELECT *, [
              if(value::VARCHAR IN ('false', '0', '0.0', '""', '[]', '{}'), NULL, value ->> '$')
              FOR value IN json_extract(
                  doc, ['order_id', 'rfid_tag', 'gas_type', 'license_plate', 'company'])] AS texts
          FROM request_rows)
), arrival_outcomes AS (
    SELECT *, coalesce(body_fault, CASE
                  WHEN order_id IS NULL OR rfid_tag IS NULL OR gas_type IS NULL THEN 'missing_field'
                  WHEN longest > 50 THEN 'too_long' ELSE 'ok' END) AS reason,
           CASE reason WHEN 'ok' THEN 200 WHEN 'too_long' THEN 500 ELSE 400 END AS status_code,
           CASE reason WHEN 'ok' THEN 'OK'
                WHEN 'invalid_json' THEN 'Invalid JSON body.'
                WHEN 'not_an_object' THEN 'The body must be a JSON object.'
                WHEN 'too_long' THEN 'Error: a field is too long for the arrival log.'
                ELSE 'Missing required fields: order_id, rfid_tag, gas_type.' END AS message
    FROM request_fields WHERE endpoint = 'arrival'
), arrivals AS (
    SELECT event_id, received_at AS arrival_time, order_id, rfid_tag, gas_type, license_plate, company
    FROM arrival_outcomes WHERE reason = 'ok'
), station_rows AS (
    SELECT DISTINCT * FROM station_logs
), completion_events AS (
    SELECT 'notice' AS feed, event_id, order_id, received_at AS event_time
    FROM request_fields WHERE endpoint = 'notice' AND order_id IS NOT NULL
    UNION ALL SELECT 'station', event_id, order_id, logged_at FROM station_rows
), order_names AS (
    SELECT name AS order_id, source_id AS order_source_id, picking_id, partner_id FROM stored_orders
    QUALIFY source_id = min(source_id) OVER (PARTITION BY name)
), notice_outcomes AS (
    SELECT event_id, order_id, picking_id,
           CASE WHEN order_id IS NULL THEN 400 WHEN coalesce(picking_id, 0) = 0 THEN 404
                WHEN p.id IS NULL THEN 500 ELSE 200 END AS status_code,
           CASE WHEN order_id IS NULL THEN coalesce(body_fault, 'missing_field')
                WHEN picking_id IS NULL THEN 'order_not_found' WHEN picking_id = 0 THEN 'no_picking'
                WHEN p.id IS NULL THEN 'picking_missing' ELSE 'ok' END AS reason
    FROM request_fields LEFT JOIN order_names USING (order_id)
    LEFT JOIN pickings p ON p.id = picking_id
    WHERE endpoint = 'notice'
), station_outcomes AS (
    SELECT event_id, logged_at, station, format('trg_{}_AfterInsert', station) AS trigger_name,
           order_id, picking_id,
           CASE WHEN picking_id IS NULL THEN 'order_not_found'
                WHEN picking_id = 0 THEN 'no_picking' ELSE 'notify' END AS outcome,
           CASE WHEN picking_id != 0
                THEN json_object('picking_id', picking_id, 'order_id', order_id)::VARCHAR
           END AS payload,
           CASE WHEN picking_id IS NULL THEN 'picking_id not found in sale_order'
                WHEN picking_id = 0 THEN 'order has no picking' END AS error_msg
    FROM station_rows LEFT JOIN order_names USING (order_id)
), visit_matches AS (
    SELECT a.*, s.event_id AS station_event_id, station, logged_at
    FROM arrivals a LEFT JOIN station_rows s
        ON a.order_id = s.order_id
        AND logged_at BETWEEN arrival_time AND arrival_time + INTERVAL 4 HOUR
), visits AS (
    SELECT event_id, order_id, gas_type, arrival_time, station_event_id, station,
           logged_at AS completed_at,
           date_sub('second', arrival_time, logged_at) AS turnaround_seconds
    FROM visit_matches
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at, station_event_id) = 1
), headed_lines AS (
    SELECT l.*, partner_id, state, date_order, state IN ('sale', 'done') AS confirmed,
           round(price_subtotal * 100)::BIGINT AS cents
    FROM stored_order_lines l JOIN stored_orders o ON l.order_id = o.source_id
)
