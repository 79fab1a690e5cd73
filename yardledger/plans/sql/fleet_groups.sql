WITH RECURSIVE links AS (
    SELECT DISTINCT rfid_tag, partner_id FROM arrivals JOIN order_names USING (order_id)
    WHERE partner_id != 0
), spokes AS (
    SELECT partner_id, min(partner_id) OVER (PARTITION BY rfid_tag) AS hub FROM links
), steps (here, there) AS (
    SELECT partner_id, hub FROM spokes UNION SELECT hub, partner_id FROM spokes
), reach (partner_id, origin) AS (
    SELECT here, here FROM steps GROUP BY here HAVING min(there) = here
    UNION
    SELECT there, origin FROM reach JOIN steps ON here = partner_id WHERE origin < there
), fleets AS (
    SELECT partner_id, min(origin) AS fleet_id FROM reach GROUP BY partner_id
)
SELECT DISTINCT rfid_tag, fleet_id, count(DISTINCT rfid_tag) OVER w AS tag_count,
       count(DISTINCT partner_id) OVER w AS customer_count
FROM links JOIN fleets USING (partner_id) WINDOW w AS (PARTITION BY fleet_id)
