SELECT hit_seq, ip, user_agent, hit_time, search_domain, search_keyword FROM searches
