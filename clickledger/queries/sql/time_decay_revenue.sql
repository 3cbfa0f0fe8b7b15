WITH weighted AS (
    SELECT *, pow(2, (search_time - hit_time) / 604800) AS weight
    FROM priors
    WHERE hit_time::HUGEINT - search_time <= 2592000
)
SELECT search_domain, search_keyword, sum(revenue::DOUBLE * weight / all_weight) AS revenue
FROM (SELECT *, sum(weight) OVER (PARTITION BY hit_seq) AS all_weight FROM weighted)
GROUP BY ALL
