SELECT search_domain, search_keyword,
    sum(revenue::DOUBLE / n) AS linear_revenue,
    sum(revenue::DOUBLE * CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END)
        AS position_revenue
FROM priors
GROUP BY ALL
