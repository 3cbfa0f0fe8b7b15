WITH weekly AS (
    SELECT *, rank() OVER (PARTITION BY week ORDER BY money DESC) AS place
    FROM (
        SELECT date_trunc('week', day)::DATE AS week, search_keyword, sum(revenue) AS money
        FROM by_arrival
        WHERE day IS NOT NULL
        GROUP BY ALL
    )
)
SELECT week, search_keyword, coalesce(w.money, 0)::DOUBLE AS revenue, coalesce(b.money, 0)::DOUBLE AS previous_revenue,
    (coalesce(w.money, 0) - coalesce(b.money, 0))::DOUBLE AS revenue_change,
    w.place AS week_rank, b.place AS previous_rank
FROM weekly w FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM weekly) b USING (week, search_keyword)
WHERE week <= (SELECT max(week) FROM weekly)
