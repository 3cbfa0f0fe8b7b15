-- The log is feed_hits.
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, search_domain, search_keyword) AS report_rank,
    search_domain, search_keyword, round(sum(revenue), 2)::VARCHAR AS revenue_text,
    (SELECT coalesce(max(day), DATE '2025-04-01') FROM parsed) AS report_date
FROM by_arrival
GROUP BY search_domain, search_keyword
