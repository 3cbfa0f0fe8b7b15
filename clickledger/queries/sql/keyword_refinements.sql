WITH steps AS (
    SELECT *, lag(search_keyword) OVER in_time AS from_keyword, hit_time::HUGEINT - lag(hit_time) OVER in_time AS gap
    FROM searches
    WHERE hit_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY visitor ORDER BY hit_time, hit_seq)
)
SELECT from_keyword, search_keyword AS to_keyword, count(*) AS refinements, count(DISTINCT visitor) AS visitors,
    coalesce(sum(money), 0)::DOUBLE AS revenue
FROM steps LEFT JOIN (SELECT search_seq, sum(revenue) AS money FROM by_time GROUP BY ALL) ON search_seq = hit_seq
WHERE from_keyword <> search_keyword AND gap <= 1800
GROUP BY ALL
