SELECT search_keyword, row_number() OVER best_first AS keyword_rank, engines, money::DOUBLE AS revenue,
    sum(money) OVER best_first / sum(money) OVER () AS cumulative_share,
    (sum(money) OVER best_first - money) * 5 < sum(money) OVER () * 4 AS in_head
FROM (
    SELECT search_keyword, count(DISTINCT search_domain) AS engines, sum(revenue) AS money FROM by_arrival GROUP BY ALL
)
WINDOW best_first AS (ORDER BY money DESC, search_keyword)
