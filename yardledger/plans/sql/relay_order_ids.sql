SELECT event_id, received_at,
       if(json_exists(doc, '$.order_id'),
          json_object('order_id', doc -> '$.order_id')::VARCHAR, '{}') AS payload
FROM request_rows WHERE endpoint = 'notice'
