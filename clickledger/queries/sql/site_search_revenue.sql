WITH typed AS (SELECT * FROM parsed WHERE identified AND internal AND keyword IS NOT NULL),
earned AS (
    SELECT search_seq AS hit_seq, count(*) AS sold, sum(revenue) AS money
    FROM (
        SELECT max(s.hit_seq) AS search_seq, p.revenue
        FROM sales p JOIN typed s ON s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
        GROUP BY p.hit_seq, p.revenue
    )
    GROUP BY search_seq
)
SELECT keyword AS search_keyword, count(*) AS searches, count(DISTINCT visitor) AS visitors,
    coalesce(sum(sold), 0)::BIGINT AS sale_count, coalesce(sum(money), 0)::DOUBLE AS revenue
FROM typed LEFT JOIN earned USING (hit_seq)
GROUP BY keyword
