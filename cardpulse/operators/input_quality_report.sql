-- Per split: rows, customers, repeated rows over all ten columns and dirty-value counts.
WITH c AS (
  SELECT split, count(*) AS rows, count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
                                     AND substr(tr_datetime, 1, 4) <> '0000'
                                     AND try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS bad_time,
         count(*) FILTER (WHERE amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE isnan(amount)) AS nan_amount,
         count(*) FILTER (WHERE term_id IS NULL) AS missing_term,
         count(*) FILTER (WHERE mcc_code_desc IS NULL OR regexp_full_match(mcc_code_desc, '\s*')
                                OR mcc_code_desc IN ('NaN', 'н/д')) AS blank_mcc_desc,
         count(*) FILTER (WHERE tr_type_desc IS NULL OR regexp_full_match(tr_type_desc, '\s*')
                                OR tr_type_desc IN ('NaN', 'н/д')) AS blank_tr_desc
  FROM card_tx GROUP BY split
), d AS (
  SELECT split, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM card_tx) GROUP BY split
)
SELECT c.split, CAST(rows AS BIGINT) AS rows, CAST(customers AS BIGINT) AS customers,
       CAST(rows - distinct_rows AS BIGINT) AS repeated_rows, CAST(bad_time AS BIGINT) AS bad_time,
       CAST(null_amount AS BIGINT) AS null_amount, CAST(nan_amount AS BIGINT) AS nan_amount,
       CAST(missing_term AS BIGINT) AS missing_term, CAST(blank_mcc_desc AS BIGINT) AS blank_mcc_desc,
       CAST(blank_tr_desc AS BIGINT) AS blank_tr_desc
FROM c JOIN d ON c.split = d.split
