SELECT hit_seq, revenue::DOUBLE AS revenue FROM parsed
