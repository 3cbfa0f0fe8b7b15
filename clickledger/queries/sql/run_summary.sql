-- The log is feed_hits.
SELECT 'feed_files' AS input_file,
    (SELECT coalesce(max(day), DATE '2025-04-01') FROM parsed) || '_SearchKeywordPerformance.tab' AS output_file,
    count(DISTINCT (search_domain, search_keyword)) AS keywords_found
FROM by_arrival
