SELECT (floor(hit_time / 900)::BIGINT - back) * 900 AS window_start, search_domain, count(*) AS searches,
    count(DISTINCT search_keyword) AS keywords
FROM searches CROSS JOIN range(4) AS steps(back)
WHERE floor(epoch(received_at)) - hit_time BETWEEN -3600 AND 86400
GROUP BY ALL
