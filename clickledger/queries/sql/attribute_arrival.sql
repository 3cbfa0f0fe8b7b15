SELECT hit_seq, p.ip, p.user_agent, p.revenue::DOUBLE AS revenue, search_seq, search_domain, search_keyword
FROM sales p LEFT JOIN by_arrival USING (hit_seq)
