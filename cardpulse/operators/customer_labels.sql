-- One row per customer with label, split and number of rows.
SELECT customer_id, CAST(min(gender) AS INTEGER) AS gender, min(split) AS split, CAST(count(*) AS BIGINT) AS n_rows
FROM card_tx GROUP BY customer_id
