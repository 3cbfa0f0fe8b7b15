SELECT search_domain, search_keyword, count(*) AS searches, coalesce(sum(sold), 0)::BIGINT AS sale_count,
    coalesce(sum(money), 0)::DOUBLE AS revenue
FROM searches
LEFT JOIN (SELECT search_seq, count(*) AS sold, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
    ON search_seq = hit_seq
GROUP BY ALL
