WITH suspects AS (
    SELECT search_domain FROM searches GROUP BY ALL
    HAVING avg(is_purchase::INT) > 0.5 AND count(DISTINCT visitor) FILTER (is_purchase) >= 2
),
recredited AS (
    SELECT s.search_domain, s.search_keyword, p.revenue AS money, p.search_domain IN (FROM suspects) AS restored
    FROM by_arrival p JOIN searches s ON s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
    WHERE s.search_domain NOT IN (FROM suspects)
    QUALIFY row_number() OVER (PARTITION BY p.hit_seq ORDER BY s.hit_seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY sum(money) DESC, search_domain, search_keyword) AS report_rank,
    search_domain, search_keyword, count(*) AS sale_count, round(sum(money), 2)::DOUBLE AS revenue,
    round(coalesce(sum(money) FILTER (restored), 0), 2)::DOUBLE AS restored_revenue
FROM recredited
GROUP BY search_domain, search_keyword
