WITH placed AS (
    SELECT hit_seq, search_keyword, words, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_split_to_array(search_keyword, '[' || $SPACE || ']+') AS words FROM searches)
),
phrases AS (
    SELECT hit_seq, search_keyword, words[place] AS phrase, 1 AS word_count FROM placed
    UNION
    SELECT hit_seq, search_keyword, words[place - 1] || ' ' || words[place], 2 FROM placed WHERE place > 1
)
SELECT phrase, word_count, count(DISTINCT search_keyword) AS keywords, count(*) AS searches,
    coalesce(sum(sold), 0)::BIGINT AS sale_count, coalesce(sum(money), 0)::DOUBLE AS revenue
FROM phrases
LEFT JOIN (SELECT search_seq, count(*) AS sold, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
    ON search_seq = hit_seq
GROUP BY ALL
