SELECT * FROM mirrored_pairs
