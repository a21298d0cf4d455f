-- Per customer: share of recent rows (position > 0.75 of the own span), mean amount
-- of recent and of early (< 0.25) rows, and their difference.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, v AS (SELECT customer_id, a, epoch_us(t) AS us FROM tx),
b AS (SELECT customer_id, min(us) AS f, max(us) AS l FROM v GROUP BY customer_id),
p AS (SELECT v.customer_id, v.a, v.us, (v.us - b.f) / greatest(b.l - b.f, 1000000) AS pos
      FROM v JOIN b ON v.customer_id = b.customer_id),
g AS (SELECT customer_id,
             coalesce(avg(CASE WHEN pos > 0.75 THEN 1.0 ELSE 0.0 END) FILTER (WHERE us IS NOT NULL), 0) AS rr,
             coalesce(avg(a) FILTER (WHERE pos > 0.75), 0) AS rm,
             coalesce(avg(a) FILTER (WHERE pos < 0.25), 0) AS em
      FROM p GROUP BY customer_id)
SELECT customer_id, rr::DOUBLE AS recent_ratio, rm::DOUBLE AS recent_amount_mean,
       em::DOUBLE AS early_amount_mean, (rm - em)::DOUBLE AS amount_trend FROM g
