WITH paths AS (
    SELECT hit_seq, count(*) AS steps,
        string_agg(search_domain, ' > ' ORDER BY place) FILTER (search_domain IS DISTINCT FROM engine_before) AS engines
    FROM (SELECT *, lag(search_domain) OVER (PARTITION BY hit_seq ORDER BY place) AS engine_before FROM journeys)
    GROUP BY hit_seq
)
SELECT coalesce(engines, '') AS path, count(*) AS sale_count, coalesce(sum(steps), 0)::BIGINT AS searches,
    sum(revenue)::DOUBLE AS revenue
FROM sales LEFT JOIN paths USING (hit_seq)
WHERE hit_time IS NOT NULL
GROUP BY ALL
