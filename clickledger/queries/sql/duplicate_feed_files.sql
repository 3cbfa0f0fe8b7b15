SELECT file_id, object_key,
    first(file_id) OVER (PARTITION BY header_line, texts ORDER BY delivered_at, file_id) AS original_file_id,
    len(texts) AS records
FROM feed_files
JOIN (SELECT file_id, list_sort(list(record_text)) AS texts FROM feed_records WHERE record_text <> '' GROUP BY ALL)
    USING (file_id)
QUALIFY original_file_id <> file_id
