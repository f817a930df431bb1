CASE WHEN isfinite(amount) AND amount > 0 THEN amount ELSE 0 END
