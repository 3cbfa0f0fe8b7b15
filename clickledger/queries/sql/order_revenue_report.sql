WITH ids AS (
    SELECT hit_seq, nullif(trim(arg_min(value, pos), $SPACE), '') AS order_id
    FROM page_params WHERE name = 'order' GROUP BY hit_seq
),
first_sales AS (
    SELECT hit_seq, count(*) OVER same_order - 1 AS repeats, sum(revenue) OVER same_order - revenue AS repeated
    FROM sales LEFT JOIN ids USING (hit_seq)
    WINDOW same_order AS (PARTITION BY coalesce('id ' || order_id, 'hit ' || hit_seq))
    QUALIFY hit_seq = min(hit_seq) OVER same_order
)
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, search_domain, search_keyword) AS report_rank,
    search_domain, search_keyword, count(*) AS order_count, round(sum(revenue), 2)::DOUBLE AS revenue,
    sum(repeats)::BIGINT AS repeat_count, round(sum(repeated), 2)::DOUBLE AS repeat_revenue
FROM first_sales JOIN by_arrival USING (hit_seq)
GROUP BY search_domain, search_keyword
