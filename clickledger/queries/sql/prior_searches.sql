SELECT hit_seq, revenue::DOUBLE AS revenue, count(*) AS pair_count,
    count(DISTINCT (search_domain, search_keyword)) AS touch_count,
    arg_min(search_seq, place) AS first_search_seq,
    arg_max(search_seq, place) AS last_search_seq
FROM priors
GROUP BY ALL
