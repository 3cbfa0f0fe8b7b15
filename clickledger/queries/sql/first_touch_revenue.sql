SELECT search_domain, search_keyword, count(*) AS sale_count, count(DISTINCT visitor) AS buyers,
    sum(revenue)::DOUBLE AS revenue
FROM priors
WHERE place = 1
GROUP BY ALL
