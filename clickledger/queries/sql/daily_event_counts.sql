SELECT day, event_code, event_name, count(DISTINCT hit_seq) AS hit_count,
    count(DISTINCT visitor) FILTER (identified) AS visitors
FROM (SELECT *, unnest(codes) AS event_code FROM parsed) LEFT JOIN event_codes USING (event_code)
WHERE event_code <> ''
GROUP BY ALL
