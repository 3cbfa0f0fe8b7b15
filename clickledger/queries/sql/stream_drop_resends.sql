SELECT min(hit_seq) AS hit_seq, hit_time_gmt, ip, event_list, referrer
FROM hits
GROUP BY hit_time_gmt, date_time, user_agent, ip, event_list, product_list, referrer, page_url, geo_region, login_id
