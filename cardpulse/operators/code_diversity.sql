-- Per customer: distinct categories and types, and the share of rows without a terminal.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT customer_id, CAST(count(DISTINCT mcc_code) AS BIGINT) AS mcc_nunique,
       CAST(count(DISTINCT tr_type) AS BIGINT) AS tr_type_nunique,
       avg(term_missing)::DOUBLE AS term_missing_ratio
FROM tx GROUP BY customer_id
