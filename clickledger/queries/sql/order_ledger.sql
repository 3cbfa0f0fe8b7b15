WITH ids AS (
    SELECT hit_seq, nullif(trim(arg_min(value, pos), $SPACE), '') AS order_id
    FROM page_params WHERE name = 'order' GROUP BY hit_seq
)
SELECT hit_seq, order_id, p.day, p.ip, p.user_agent, p.revenue::DOUBLE AS revenue, search_domain, search_keyword,
    count(*) OVER same_order - 1 AS repeat_count, (sum(p.revenue) OVER same_order - p.revenue)::DOUBLE AS repeat_revenue
FROM sales p LEFT JOIN ids USING (hit_seq) LEFT JOIN by_arrival USING (hit_seq)
WINDOW same_order AS (PARTITION BY coalesce('id ' || order_id, 'hit ' || hit_seq))
QUALIFY hit_seq = min(hit_seq) OVER same_order
