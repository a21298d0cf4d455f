-- Per customer: entropy -sum p*log2(p + 1e-9) of the category mix and of the type mix.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, m AS (SELECT customer_id, count(*) AS n FROM tx GROUP BY customer_id, mcc_code),
mt AS (SELECT customer_id, n, sum(n) OVER (PARTITION BY customer_id) AS tot FROM m),
t AS (SELECT customer_id, count(*) AS n FROM tx GROUP BY customer_id, tr_type),
tt AS (SELECT customer_id, n, sum(n) OVER (PARTITION BY customer_id) AS tot FROM t),
em AS (SELECT customer_id, -sum((n / tot) * log2(n / tot + 1e-9)) AS e FROM mt GROUP BY 1),
et AS (SELECT customer_id, -sum((n / tot) * log2(n / tot + 1e-9)) AS e FROM tt GROUP BY 1)
SELECT em.customer_id, em.e::DOUBLE AS mcc_entropy, et.e::DOUBLE AS tr_type_entropy
FROM em JOIN et ON em.customer_id = et.customer_id
