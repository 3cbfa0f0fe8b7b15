WITH usable AS (
    SELECT *, hit_time - lag(hit_time) OVER (PARTITION BY visitor ORDER BY hit_time, hit_seq) AS gap
    FROM parsed
    WHERE identified AND floor(epoch(received_at)) - hit_time BETWEEN -3600 AND 86400
)
SELECT ip, user_agent, min(hit_time) AS start_time, max(hit_time) AS end_time, count(*) AS hit_count,
    count(*) FILTER (is_search) AS searches, count(*) FILTER (is_sale) AS sale_count,
    sum(sale_revenue)::DOUBLE AS revenue
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY visitor ORDER BY hit_time, hit_seq) AS breaks FROM usable
)
GROUP BY ip, user_agent, breaks
