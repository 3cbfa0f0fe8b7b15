SELECT hit_seq, ip, user_agent, hit_time AS purchase_time, revenue::DOUBLE AS revenue FROM sales
