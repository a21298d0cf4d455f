-- Each distinct valid time with hour, weekday (Monday 0), month, weekend flag and day part.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT DISTINCT t::TIMESTAMP AS t, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
       CAST(month(t) AS INTEGER) AS month, CAST(CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CASE WHEN hour(t) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(t) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(t) BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS day_part
FROM tx WHERE t IS NOT NULL
