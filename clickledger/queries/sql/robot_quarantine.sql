WITH verdicts AS (
    SELECT trim(ip, $SPACE) AS ip, trim(user_agent, $SPACE) AS user_agent,
        last(is_bot ORDER BY reviewed_at, review_id) AS robot
    FROM visitor_labels WHERE is_bot IS NOT NULL GROUP BY 1, 2
),
earned AS (SELECT search_seq AS hit_seq, count(*) AS sold, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
SELECT search_domain, search_keyword,
    count(*) FILTER (robot IS NOT TRUE) AS searches,
    coalesce(sum(sold) FILTER (robot IS NOT TRUE), 0)::BIGINT AS sale_count,
    coalesce(sum(money) FILTER (robot IS NOT TRUE), 0)::DOUBLE AS revenue,
    count(*) FILTER (robot) AS robot_searches,
    coalesce(sum(sold) FILTER (robot), 0)::BIGINT AS robot_sales,
    coalesce(sum(money) FILTER (robot), 0)::DOUBLE AS robot_revenue
FROM searches LEFT JOIN earned USING (hit_seq) LEFT JOIN verdicts USING (ip, user_agent)
GROUP BY ALL
