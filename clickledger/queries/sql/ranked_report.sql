SELECT row_number() OVER (ORDER BY sum(revenue) DESC, search_domain, search_keyword) AS report_rank,
    search_domain, search_keyword, round(sum(revenue), 2)::DOUBLE AS revenue
FROM by_arrival
GROUP BY search_domain, search_keyword
