SELECT grouping(search_domain, week, region)::INT AS summed_over, search_domain, week, region AS geo_region,
    count(*) AS sale_count, count(DISTINCT visitor) AS buyers, sum(revenue)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', day)::DATE AS week, nullif(trim(geo_region, $SPACE), '') AS region FROM by_arrival)
GROUP BY CUBE (search_domain, week, region)
HAVING count(*) > 0
