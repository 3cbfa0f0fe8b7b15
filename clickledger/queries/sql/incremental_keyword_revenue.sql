SELECT search_domain, search_keyword, count(*) AS sale_count, sum(revenue)::DOUBLE AS revenue,
    max(hit_seq) AS last_sale_seq
FROM by_arrival
GROUP BY ALL
