SELECT hit_seq, search_domain FROM parsed
