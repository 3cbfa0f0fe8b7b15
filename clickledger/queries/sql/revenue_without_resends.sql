WITH kept AS (
    SELECT * FROM parsed
    WHERE hit_seq IN (
        SELECT min(hit_seq) FROM hits
        GROUP BY hit_time_gmt, date_time, user_agent, ip, event_list, product_list, referrer,
            page_url, geo_region, login_id
    )
),
credited AS (
    SELECT true AS of_kept, s.search_domain, s.search_keyword, p.revenue
    FROM kept p JOIN kept s ON s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
    WHERE p.is_sale AND s.is_search
    QUALIFY row_number() OVER (PARTITION BY p.hit_seq ORDER BY s.hit_seq DESC) = 1
    UNION ALL
    SELECT false, search_domain, search_keyword, revenue FROM by_arrival
)
SELECT search_domain, search_keyword,
    count(*) FILTER (NOT of_kept) AS sales_all,
    coalesce(sum(revenue) FILTER (NOT of_kept), 0)::DOUBLE AS revenue_all,
    count(*) FILTER (of_kept) AS sales_kept,
    coalesce(sum(revenue) FILTER (of_kept), 0)::DOUBLE AS revenue_kept
FROM credited
GROUP BY ALL
