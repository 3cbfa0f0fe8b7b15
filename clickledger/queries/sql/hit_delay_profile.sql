SELECT received_at::DATE AS load_date,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
    count(*) FILTER (delay BETWEEN 61 AND 3600) AS within_hour,
    count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (delay > 86400) AS later,
    coalesce(sum(sale_revenue) FILTER (delay > 86400), 0)::DOUBLE AS later_revenue
FROM (SELECT *, floor(epoch(received_at)) - hit_time AS delay FROM parsed)
GROUP BY ALL
