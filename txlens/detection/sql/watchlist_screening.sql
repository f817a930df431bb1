SELECT
    entry_id,
    count(*) FILTER (sent) AS sent_rows,
    count(*) FILTER (NOT sent) AS received_rows,
    sum(if(sent, $positive_amount, 0)) AS sent_amount,
    sum(if(sent, 0, $positive_amount)) AS received_amount,
    max(timestamp) AS last_hit_at
FROM (SELECT *, $normal_address AS listed FROM address_watchlist)
LEFT JOIN (SELECT *, $normal_address AS party FROM ($address_sides))
    ON listed = party
    AND timestamp >= coalesce(listed_at, '-infinity')
    AND timestamp < coalesce(delisted_at, 'infinity')
GROUP BY entry_id
