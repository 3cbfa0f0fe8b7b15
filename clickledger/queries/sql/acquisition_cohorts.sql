WITH firsts AS (
    SELECT *, date_trunc('week', day)::DATE AS cohort_week
    FROM searches
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor ORDER BY day, hit_seq) = 1
),
weeks AS (
    SELECT f.search_domain, cohort_week, ((h.day - cohort_week) // 7)::INT AS week_no,
        count(DISTINCT h.visitor) AS active_visitors, sum(h.sale_revenue) AS money
    FROM firsts f
    JOIN parsed h ON h.visitor = f.visitor AND (h.day > f.day OR (h.day = f.day AND h.hit_seq >= f.hit_seq))
    GROUP BY ALL
),
sizes AS (SELECT search_domain, cohort_week, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT search_domain, cohort_week, week_no, cohort_size, active_visitors, money::DOUBLE AS revenue,
    sum(money) OVER (PARTITION BY search_domain, cohort_week ORDER BY week_no) / cohort_size AS revenue_per_visitor
FROM weeks JOIN sizes USING (search_domain, cohort_week)
