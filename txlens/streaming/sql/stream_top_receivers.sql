WITH silver AS ($stream_silver_upsert)
SELECT * EXCLUDE (place), if(place <= 3, place::INTEGER, NULL) AS top_rank
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY amount DESC NULLS LAST, receiving_address NULLS LAST) AS place
    FROM ($latest_sales)
)
