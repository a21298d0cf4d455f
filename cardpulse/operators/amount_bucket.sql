-- Each distinct non-null amount with its right-closed signed band.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT DISTINCT a AS amount, CASE WHEN a IS NULL THEN NULL WHEN a <= -10000 THEN 'vn' WHEN a <= -1000 THEN 'n' WHEN a <= 0 THEN 'nz'
              WHEN a <= 1000 THEN 'sp' WHEN a <= 10000 THEN 'mp' ELSE 'lp' END AS band FROM tx WHERE a IS NOT NULL
