-- Per customer after the whole feed: rows, rows with a valid time, amount sum and the
-- first and last valid time.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(t) AS BIGINT) AS valid_rows,
       coalesce(sum(a), 0)::DOUBLE AS amount_sum, min(t)::TIMESTAMP AS first_time, max(t)::TIMESTAMP AS last_time
FROM tx GROUP BY customer_id
