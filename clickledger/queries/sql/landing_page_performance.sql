WITH visits AS (
    SELECT visitor, visit_no, count(*) AS size, sum(sale_revenue) AS money FROM visit_hits GROUP BY ALL
)
SELECT search_domain, nullif(regexp_extract(trim(page_url, $SPACE), '^[^?#]*'), '') AS landing_page,
    count(*) AS visit_count, count(*) FILTER (size = 1) AS bounces, count(*) FILTER (money > 0) AS buying_visits,
    avg((size = 1)::INT) AS bounce_rate, sum(money)::DOUBLE AS revenue
FROM visit_hits JOIN visits USING (visitor, visit_no)
WHERE opens AND is_search
GROUP BY ALL
