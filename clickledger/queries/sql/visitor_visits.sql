SELECT arg_min(hit_seq, step) AS first_hit_seq, ip, user_agent, visit_no,
    min(hit_time) AS start_time, max(hit_time) AS end_time,
    max(search_domain) FILTER (opens) AS search_domain, max(search_keyword) FILTER (opens) AS search_keyword,
    count(*) AS hit_count, count(*) FILTER (is_sale) AS sale_count, sum(sale_revenue)::DOUBLE AS revenue
FROM visit_hits
GROUP BY ALL
