WITH raised AS (
    SELECT sending_address AS address, 'amount_outliers' AS detector FROM ($amount_outliers)
    UNION ALL SELECT receiving_address, 'fan_in_bursts' FROM ($fan_in_bursts)
    UNION ALL SELECT sending_address, 'pass_through_payments' FROM ($pass_through_payments)
    UNION ALL SELECT sending_address, 'region_hops' FROM ($region_hops)
    UNION ALL SELECT unnest([address_a, address_b]), 'round_trip_sales' FROM ($round_trip_sales)
),
cases AS (
    SELECT
        address,
        count(*) AS alerts,
        string_agg(DISTINCT detector, ',' ORDER BY detector) AS detectors,
        count(DISTINCT detector)::INTEGER AS detector_count
    FROM raised
    GROUP BY address
)
SELECT *, row_number() OVER (ORDER BY detector_count DESC, alerts DESC, address) AS queue_rank
FROM cases
