WITH engines AS (
    SELECT search_domain, count(*) AS searches, count(*) FILTER (is_purchase) AS searches_on_purchases,
        sum(sale_revenue)::DOUBLE AS same_hit_revenue, avg(is_purchase::INT) > 0.5 AS suspect
    FROM searches
    GROUP BY ALL
),
displaced AS (
    SELECT search_domain, sum(revenue) AS money
    FROM by_arrival p JOIN engines USING (search_domain)
    WHERE suspect AND EXISTS (
        FROM searches s JOIN engines e USING (search_domain)
        WHERE NOT e.suspect AND s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (suspect, money), coalesce(money, 0)::DOUBLE AS displaced_revenue, suspect
FROM engines LEFT JOIN displaced USING (search_domain)
