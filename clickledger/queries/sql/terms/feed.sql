-- The log is the non-empty records of the delivered files whose header is complete.
split_lines AS (
    SELECT file_id, record_seq,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)] AS fields
    FROM (
        SELECT file_id, record_seq, record_text AS line FROM feed_records
        UNION ALL
        SELECT file_id, NULL, header_line FROM feed_files
    )
    WHERE line <> ''
),
checked_files AS (
    SELECT f.*, coalesce(h.fields, []) AS names,
        [name FOR name IN ['date_time', 'event_list', 'hit_time_gmt', 'ip', 'product_list', 'referrer', 'user_agent']
            IF NOT list_contains(coalesce(h.fields, []), name)] AS missing,
        len(missing) = 0 AS accepted
    FROM feed_files f
    LEFT JOIN split_lines h ON h.file_id = f.file_id AND h.record_seq IS NULL
),
named_fields AS (
    SELECT file_id, object_key, record_seq, len(fields) - len(names) AS surplus, unnest(names) AS name,
        generate_subscripts(names, 1) AS place, fields
    FROM split_lines JOIN checked_files USING (file_id)
    WHERE accepted AND record_seq IS NOT NULL
),
feed_hits AS (
    SELECT row_number() OVER (ORDER BY object_key, record_seq) AS hit_seq, file_id, record_seq, surplus,
        row_number() OVER (PARTITION BY file_id ORDER BY record_seq) AS row_no,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'hit_time_gmt'), '') AS hit_time_gmt,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'date_time'), '') AS date_time,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'user_agent'), '') AS user_agent,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'ip'), '') AS ip,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'event_list'), '') AS event_list,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'product_list'), '') AS product_list,
        nullif(last(fields[place] ORDER BY place) FILTER (name = 'referrer'), '') AS referrer
    FROM named_fields
    GROUP BY file_id, object_key, record_seq, surplus
),
log AS (SELECT *, NULL::VARCHAR AS page_url FROM feed_hits)
