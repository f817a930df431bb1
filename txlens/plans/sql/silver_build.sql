SELECT * EXCLUDE (timestamp_unix) FROM ($new_load)
