SELECT day, search_domain, search_keyword, count(*) AS sale_count, count(DISTINCT visitor) AS buyers,
    sum(revenue)::DOUBLE AS revenue
FROM by_arrival
GROUP BY ALL
