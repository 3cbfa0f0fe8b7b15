SELECT hit_seq, file_id, row_no, hit_time_gmt, date_time, user_agent, ip, event_list, product_list, referrer
FROM feed_hits
