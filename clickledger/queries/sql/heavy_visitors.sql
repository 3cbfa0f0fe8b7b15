WITH bursts AS (
    SELECT *, count(hit_time) OVER (PARTITION BY visitor ORDER BY hit_time::HUGEINT RANGE 59 PRECEDING) AS burst
    FROM parsed
    WHERE identified
)
SELECT ip, user_agent, count(*) AS hit_count, max(burst) AS peak_hits,
    count(*) FILTER (is_search) AS searches,
    count(*) FILTER (is_sale) AS sale_count,
    sum(sale_revenue)::DOUBLE AS revenue,
    count(*) / (SELECT count(*) FROM bursts) AS hit_share
FROM bursts
GROUP BY ip, user_agent
HAVING hit_count >= 100 OR peak_hits >= 20
