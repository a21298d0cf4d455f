SELECT customer_id, split, gender,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 'unknown'
            WHEN amount <= -10000 THEN 'vn' WHEN amount <= -1000 THEN 'n' WHEN amount <= 0 THEN 'nz'
            WHEN amount <= 1000 THEN 'sp' WHEN amount <= 10000 THEN 'mp' ELSE 'lp' END AS band,
       CASE WHEN t IS NULL THEN 'unknown'
            WHEN hour(t) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(t) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(t) BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS day_part,
       count(*) AS n
FROM (SELECT *, CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      AND tr_datetime NOT LIKE '0000%' THEN TRY_CAST(tr_datetime AS TIMESTAMP) END AS t
      FROM card_tx)
GROUP BY ALL
