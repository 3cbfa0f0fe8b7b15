WITH RECURSIVE parents AS (
    SELECT c.hit_seq AS child, arg_max(p.hit_seq, p.step) AS parent
    FROM visit_hits c
    JOIN visit_hits p
        ON p.visitor = c.visitor AND trim(p.page_url, $SPACE) = trim(c.referrer, $SPACE) AND p.step < c.step
    WHERE NOT c.is_search AND trim(c.referrer, $SPACE) <> ''
    GROUP BY c.hit_seq
),
chain(hit_seq, reached, depth) AS (
    SELECT hit_seq, hit_seq, 0::BIGINT FROM visit_hits WHERE is_sale
    UNION ALL
    SELECT hit_seq, parent, depth + 1 FROM chain JOIN parents ON child = reached
)
SELECT c.hit_seq, p.revenue::DOUBLE AS revenue, reached AS root_seq, depth, r.search_domain, r.search_keyword
FROM chain c JOIN sales p USING (hit_seq) JOIN parsed r ON r.hit_seq = reached
WHERE reached NOT IN (SELECT child FROM parents)
