SELECT ip, user_agent, max(hit_seq) AS last_hit_seq,
    arg_max(search_domain, hit_seq) FILTER (is_search) AS search_domain,
    arg_max(search_keyword, hit_seq) FILTER (is_search) AS search_keyword,
    count(*) AS hit_count, count(*) FILTER (is_search) AS searches, count(*) FILTER (is_sale) AS sale_count,
    sum(sale_revenue)::DOUBLE AS revenue
FROM parsed
WHERE identified
GROUP BY ALL
