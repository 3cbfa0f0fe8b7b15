WITH views AS (
    SELECT visitor, visit_no, min(step) AS viewed FROM visit_hits WHERE '2' IN codes GROUP BY ALL
),
carts AS (
    SELECT visitor, visit_no, min(step) AS carted
    FROM visit_hits JOIN views USING (visitor, visit_no) WHERE '12' IN codes AND step > viewed GROUP BY ALL
),
checkouts AS (
    SELECT visitor, visit_no, min(step) AS checked_out
    FROM visit_hits JOIN carts USING (visitor, visit_no) WHERE '11' IN codes AND step > carted GROUP BY ALL
),
purchases AS (
    SELECT visitor, visit_no, min(step) AS purchased
    FROM visit_hits JOIN checkouts USING (visitor, visit_no) WHERE '1' IN codes AND step > checked_out GROUP BY ALL
)
SELECT search_domain, count(*) AS visit_count, count(viewed) AS viewed, count(carted) AS carted,
    count(checked_out) AS checked_out, count(purchased) AS purchased
FROM visit_hits
LEFT JOIN views USING (visitor, visit_no)
LEFT JOIN carts USING (visitor, visit_no)
LEFT JOIN checkouts USING (visitor, visit_no)
LEFT JOIN purchases USING (visitor, visit_no)
WHERE opens AND is_search
GROUP BY ALL
