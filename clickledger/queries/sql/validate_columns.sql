SELECT file_id, accepted, len(names)::INT AS column_count,
    coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM checked_files
