WITH openers AS (
    SELECT * FROM searches
    QUALIFY (search_domain, search_keyword)
        IS DISTINCT FROM lag((search_domain, search_keyword)) OVER (PARTITION BY visitor ORDER BY hit_seq)
),
periods AS (
    SELECT hit_seq AS from_seq, lead(hit_seq) OVER (PARTITION BY visitor ORDER BY hit_seq) AS to_seq, * FROM openers
)
SELECT from_seq, to_seq, p.ip, p.user_agent, p.search_domain, p.search_keyword,
    count(*) FILTER (h.is_search) AS searches, sum(h.sale_revenue)::DOUBLE AS revenue
FROM periods p JOIN parsed h ON h.visitor = p.visitor AND h.hit_seq >= from_seq AND coalesce(h.hit_seq < to_seq, true)
GROUP BY ALL
