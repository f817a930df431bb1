-- The percentage of `n` rows that are not `problem_rows`, rounded half up in whole numbers.
((n - problem_rows) * 20000 + n) // (2 * n) / 100
