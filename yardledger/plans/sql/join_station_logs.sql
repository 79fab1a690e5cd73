SELECT * EXCLUDE (partner_id) FROM station_rows LEFT JOIN order_names USING (order_id)
