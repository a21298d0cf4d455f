-- The fitted code lists of the training split: the 60 and 20 categories and the 25
-- types with most rows, ties to the smaller code.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, m AS (SELECT mcc_code AS code, count(*) AS n FROM tx WHERE split = 'train' GROUP BY 1),
r AS (SELECT code, n, row_number() OVER (ORDER BY n DESC, code) AS rk FROM m),
t AS (SELECT tr_type AS code, count(*) AS n FROM tx WHERE split = 'train' GROUP BY 1),
rt AS (SELECT code, n, row_number() OVER (ORDER BY n DESC, code) AS rk FROM t)
SELECT 'mcc60' AS list, CAST(rk AS INTEGER) AS rank, CAST(code AS INTEGER) AS code, CAST(n AS BIGINT) AS rows FROM r WHERE rk <= 60
UNION ALL SELECT 'mcc20', CAST(rk AS INTEGER), CAST(code AS INTEGER), CAST(n AS BIGINT) FROM r WHERE rk <= 20
UNION ALL SELECT 'tr25', CAST(rk AS INTEGER), CAST(code AS INTEGER), CAST(n AS BIGINT) FROM rt WHERE rk <= 25
