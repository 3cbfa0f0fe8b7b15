SELECT hit_seq, pos::INT AS pos, authority, name, value FROM params
