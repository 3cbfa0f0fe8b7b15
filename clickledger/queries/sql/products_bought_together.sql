WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding
    FROM (SELECT DISTINCT hit_seq, product FROM sales JOIN items USING (hit_seq) WHERE amount > 0 AND product <> '')
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together, a.holding AS count_a, b.holding AS count_b,
    count(*) * (SELECT count(DISTINCT hit_seq) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets a JOIN baskets b ON a.hit_seq = b.hit_seq AND a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
HAVING count(*) >= 2
