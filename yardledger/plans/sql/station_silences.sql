WITH gaps AS (
    SELECT station, lag(logged_at) OVER (PARTITION BY station ORDER BY logged_at) AS silent_from,
           logged_at AS silent_until
    FROM station_rows QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
)
SELECT g.*, date_sub('second', silent_from, silent_until) AS silent_seconds,
       count(*) FILTER (r.station != g.station) AS other_rows
FROM gaps g LEFT JOIN station_rows r ON logged_at > silent_from AND logged_at < silent_until
GROUP BY ALL
