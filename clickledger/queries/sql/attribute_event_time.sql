SELECT hit_seq, ip, user_agent, p.hit_time AS purchase_time, p.revenue::DOUBLE AS revenue,
    search_seq, search_domain, search_keyword
FROM sales p LEFT JOIN by_time USING (hit_seq)
