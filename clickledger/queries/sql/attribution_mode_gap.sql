WITH claims AS (
    SELECT search_domain, search_keyword, a.revenue AS on_arrival, t.revenue AS on_time
    FROM by_arrival a FULL JOIN by_time t USING (hit_seq, search_domain, search_keyword)
)
SELECT search_domain, search_keyword,
    coalesce(sum(on_arrival), 0)::DOUBLE AS arrival_revenue,
    coalesce(sum(on_time), 0)::DOUBLE AS event_time_revenue,
    (coalesce(sum(on_time), 0) - coalesce(sum(on_arrival), 0))::DOUBLE AS difference,
    count(*) FILTER (on_arrival IS NULL) AS sales_gained,
    count(*) FILTER (on_time IS NULL) AS sales_lost
FROM claims
GROUP BY ALL
