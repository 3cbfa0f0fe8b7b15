WITH daily AS (SELECT search_domain, day, sum(revenue) AS money FROM by_arrival WHERE day IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT e.search_domain, c.day,
        sum(coalesce(money, 0)) FILTER (back = 0)::DOUBLE AS revenue,
        avg(coalesce(money, 0)) FILTER (back > 0) AS baseline_mean,
        stddev_samp(coalesce(money, 0)) FILTER (back > 0) AS baseline_sd,
        count(money) FILTER (back > 0) AS earning_days
    FROM (SELECT DISTINCT search_domain FROM daily) e
    CROSS JOIN (SELECT DISTINCT day FROM daily WHERE day >= (SELECT min(day) + 14 FROM daily)) c
    CROSS JOIN range(15) AS steps(back)
    LEFT JOIN daily d ON d.search_domain = e.search_domain AND d.day = c.day - back::INT
    GROUP BY ALL
)
SELECT * EXCLUDE (earning_days),
    CASE
        WHEN revenue > baseline_mean + 3 * baseline_sd THEN 'high'
        WHEN revenue < baseline_mean / 4 AND earning_days = 14 THEN 'low'
    END AS alert
FROM compared
