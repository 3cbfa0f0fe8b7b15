WITH RECURSIVE totals AS (
    SELECT search_keyword, searched, coalesce(money, 0) AS money
    FROM (SELECT search_keyword, count(*) AS searched FROM searches GROUP BY ALL)
    LEFT JOIN (SELECT search_keyword, sum(revenue) AS money FROM by_arrival GROUP BY ALL) USING (search_keyword)
),
cuts AS (
    SELECT search_keyword, search_keyword[:gap - 1] AS head, search_keyword[gap + 1:] AS tail
    FROM (SELECT *, unnest(range(1, length(search_keyword) + 1)) AS gap FROM totals WHERE length(search_keyword) >= 6)
),
deletions AS (
    SELECT c.search_keyword AS a, t.search_keyword AS b
    FROM cuts c JOIN totals t ON t.search_keyword = head || tail AND length(t.search_keyword) >= 6
),
links AS (
    SELECT x.search_keyword AS a, y.search_keyword AS b FROM cuts x JOIN cuts y USING (head, tail)
    UNION ALL SELECT a, b FROM deletions
    UNION SELECT b, a FROM deletions
),
reach(search_keyword, other) AS (
    SELECT search_keyword, search_keyword FROM totals
    UNION
    SELECT search_keyword, b FROM reach JOIN links ON a = other
)
SELECT k.search_keyword, k.searched AS searches, first(other ORDER BY o.searched DESC, other) AS group_keyword,
    count(*) AS group_size, sum(o.money)::DOUBLE AS group_revenue
FROM totals k JOIN reach USING (search_keyword) JOIN totals o ON o.search_keyword = other
GROUP BY ALL
