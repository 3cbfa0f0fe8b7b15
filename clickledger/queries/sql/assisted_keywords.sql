SELECT search_domain, search_keyword,
    count(*) FILTER (closes) AS closed_sales,
    coalesce(sum(revenue) FILTER (closes), 0)::DOUBLE AS closed_revenue,
    count(*) FILTER (NOT closes) AS assisted_sales,
    coalesce(sum(revenue) FILTER (NOT closes), 0)::DOUBLE AS assisted_revenue
FROM (SELECT hit_seq, revenue, search_domain, search_keyword, bool_or(place = n) AS closes FROM journeys GROUP BY ALL)
GROUP BY ALL
