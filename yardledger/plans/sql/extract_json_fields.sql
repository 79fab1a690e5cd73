SELECT event_id, order_id, rfid_tag, gas_type, license_plate, company FROM arrival_outcomes
