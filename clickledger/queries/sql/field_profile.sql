WITH cells AS (
    SELECT h.received_at::DATE AS load_date,
        unnest(['hit_time_gmt', 'date_time', 'referrer', 'user_agent', 'ip', 'event_list', 'product_list'])
            AS column_name,
        unnest([h.hit_time_gmt, h.date_time, h.referrer, h.user_agent, h.ip, h.event_list, h.product_list]) AS value,
        unnest([hit_time IS NULL, day IS NULL, authority IS NULL]) AS gives_nothing
    FROM hits h JOIN parsed USING (hit_seq)
)
SELECT load_date, column_name,
    count(*) AS total_rows,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, $SPACE) = '') AS blank_rows,
    count(*) FILTER (trim(value, $SPACE) NOT IN ('', value)) AS padded_rows,
    count(*) FILTER (trim(value, $SPACE) <> '' AND gives_nothing) AS unreadable_rows,
    max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
