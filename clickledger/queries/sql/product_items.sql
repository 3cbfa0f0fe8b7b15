SELECT hit_seq, pos::INT AS pos, category, product, quantity, amount::DOUBLE AS revenue FROM items
