SELECT row_number() OVER (ORDER BY event_id) AS id, order_id, rfid_tag, license_plate, company,
       arrival_time, gas_type
FROM arrivals
