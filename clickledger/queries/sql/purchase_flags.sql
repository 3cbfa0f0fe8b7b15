SELECT hit_seq, is_purchase FROM parsed
