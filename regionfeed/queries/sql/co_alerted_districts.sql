SELECT *, n_both / (n_a + n_b - n_both) AS overlap FROM district_pairs
