WITH RECURSIVE visitors AS (
    SELECT visitor, list_distinct(list(nullif(trim(login_id, $SPACE), ''))) AS accounts
    FROM parsed
    WHERE identified
    GROUP BY visitor
),
signed_in AS (SELECT visitor, unnest(accounts) AS account FROM visitors WHERE len(accounts) <= 10),
reach(visitor, other) AS (
    SELECT visitor, visitor FROM visitors
    UNION
    SELECT r.visitor, b.visitor FROM reach r JOIN signed_in a ON a.visitor = r.other JOIN signed_in b USING (account)
),
credited AS (
    SELECT s.search_domain, s.search_keyword, p.revenue AS money, s.visitor <> p.visitor AS crosses
    FROM sales p JOIN reach r USING (visitor) JOIN searches s ON s.visitor = r.other AND s.hit_seq <= p.hit_seq
    QUALIFY row_number() OVER (PARTITION BY p.hit_seq ORDER BY s.hit_seq DESC) = 1
)
SELECT search_domain, search_keyword, count(*) AS sale_count, sum(money)::DOUBLE AS revenue,
    coalesce(sum(money) FILTER (crosses), 0)::DOUBLE AS cross_device_revenue
FROM credited
GROUP BY ALL
