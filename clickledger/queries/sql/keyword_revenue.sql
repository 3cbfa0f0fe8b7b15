SELECT search_domain, search_keyword, count(*) AS sale_count, sum(revenue)::DOUBLE AS revenue
FROM by_arrival
GROUP BY ALL
