-- Per branch: its record with the greatest recorded_at, all columns unchanged.
SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY branch ORDER BY recorded_at DESC) = 1
