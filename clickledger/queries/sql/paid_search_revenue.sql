WITH earned AS (SELECT search_seq AS hit_seq, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
SELECT search_domain, search_keyword,
    count(*) FILTER (paid) AS paid_searches,
    coalesce(sum(money) FILTER (paid), 0)::DOUBLE AS paid_revenue,
    count(*) FILTER (paid IS NOT TRUE) AS organic_searches,
    coalesce(sum(money) FILTER (paid IS NOT TRUE), 0)::DOUBLE AS organic_revenue
FROM (
    SELECT *, hit_seq IN (SELECT hit_seq FROM page_params WHERE name = 'clid' AND trim(value, $SPACE) <> '') AS paid
    FROM searches
)
LEFT JOIN earned USING (hit_seq)
GROUP BY ALL
