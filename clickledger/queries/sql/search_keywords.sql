SELECT hit_seq, search_keyword FROM parsed
