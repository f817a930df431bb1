-- The column `mean`, rounded half up to four places as it is written in decimal.
coalesce(round(TRY_CAST(mean::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE, mean)
