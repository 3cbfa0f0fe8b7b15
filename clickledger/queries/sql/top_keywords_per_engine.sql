SELECT search_domain,
    row_number() OVER (PARTITION BY search_domain ORDER BY money DESC, search_keyword)::INT AS keyword_rank,
    search_keyword, money::DOUBLE AS revenue, money / sum(money) OVER (PARTITION BY search_domain) AS engine_share
FROM (SELECT search_domain, search_keyword, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
QUALIFY keyword_rank <= 10
