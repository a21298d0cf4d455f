-- The cleaned feed: parsed time, NaN-free amount and terminal flag, one row per input row.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT customer_id, t::TIMESTAMP AS tr_datetime, mcc_code, tr_type, a AS amount,
       CAST(term_missing AS INTEGER) AS term_id_missing, gender, split FROM tx
