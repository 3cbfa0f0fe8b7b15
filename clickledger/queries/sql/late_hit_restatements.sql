WITH loads AS (
    SELECT priors.*, p.received_at::DATE AS load_date, s.received_at::DATE AS search_load_date
    FROM priors JOIN hits p USING (hit_seq) JOIN hits s ON s.hit_seq = search_seq
),
published AS (
    SELECT * FROM loads
    WHERE search_load_date <= load_date
    QUALIFY row_number() OVER (PARTITION BY hit_seq ORDER BY place DESC) = 1
)
SELECT hit_seq, f.load_date, f.revenue::DOUBLE AS revenue,
    o.search_domain AS old_domain, o.search_keyword AS old_keyword,
    f.search_domain AS new_domain, f.search_keyword AS new_keyword, f.search_load_date AS corrected_on
FROM loads f LEFT JOIN published o USING (hit_seq)
WHERE f.place = f.n
    AND (o.search_domain IS DISTINCT FROM f.search_domain OR o.search_keyword IS DISTINCT FROM f.search_keyword)
