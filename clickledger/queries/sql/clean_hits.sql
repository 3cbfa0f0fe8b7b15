SELECT hit_seq, hit_time_gmt, date_time, ip, user_agent,
    coalesce(trim(referrer, $SPACE), '') AS referrer,
    coalesce(trim(event_list, $SPACE), '') AS event_list,
    coalesce(trim(product_list, $SPACE), '') AS product_list
FROM parsed
