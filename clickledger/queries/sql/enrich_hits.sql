SELECT hit_seq, search_domain, search_keyword, is_purchase, revenue::DOUBLE AS revenue FROM parsed
