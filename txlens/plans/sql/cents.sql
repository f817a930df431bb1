-- Through text, so that 1.005 is rounded up as written and not down as stored.
CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2))
