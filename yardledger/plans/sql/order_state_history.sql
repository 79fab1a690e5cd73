WITH versions AS (
    FROM (SELECT source_id, source_write_date AS valid_from, state, seq
          FROM order_rows WHERE fault IS NULL
          UNION ALL SELECT source_id, source_write_date, state, NULL FROM stored_orders)
    WHERE valid_from != ''
    QUALIFY row_number() OVER (PARTITION BY source_id, valid_from ORDER BY seq DESC NULLS LAST) = 1
), changes AS (
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY source_id ORDER BY valid_from)
)
SELECT source_id, (row_number() OVER w)::INT AS version_no, state, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY source_id ORDER BY valid_from)
