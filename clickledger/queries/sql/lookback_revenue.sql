SELECT search_domain, search_keyword,
    coalesce(sum(revenue) FILTER (age <= 1800), 0)::DOUBLE AS revenue_30m,
    coalesce(sum(revenue) FILTER (age <= 86400), 0)::DOUBLE AS revenue_1d,
    coalesce(sum(revenue) FILTER (age <= 604800), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(revenue) FILTER (age <= 2592000), 0)::DOUBLE AS revenue_30d,
    sum(revenue)::DOUBLE AS revenue_all
FROM (SELECT *, hit_time::HUGEINT - search_time AS age FROM by_time)
GROUP BY ALL
