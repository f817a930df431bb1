SELECT *, CASE output_name WHEN 'top_receivers' THEN 2 ELSE 1 END AS written_in_run
FROM ($gated_build)
