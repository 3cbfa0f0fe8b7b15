WITH missed AS (
    SELECT DISTINCT hit_seq, p.authority, name, lower(trim(value, $SPACE)) AS tidied
    FROM params JOIN parsed p USING (hit_seq)
    WHERE NOT internal AND NOT has_touch AND tidied <> ''
)
SELECT authority, name, count(DISTINCT hit_seq) AS hit_count, count(DISTINCT tidied) AS distinct_values,
    first(tidied ORDER BY carriers DESC, tidied) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY authority, name, tidied) AS carriers FROM missed)
GROUP BY ALL
