-- Each distinct valid transaction date and holiday: signed days to the nearest of the
-- holiday's dates in the previous, same or next year (earlier year on a tie).
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, dates AS (SELECT DISTINCT CAST(t AS DATE) AS date FROM tx WHERE t IS NOT NULL),
dd AS (
  SELECT x.date, h.name AS holiday, o.off,
         CASE WHEN month(make_date(year(x.date) + o.off, h.month, 1) + (h.day - 1)) = h.month
              THEN x.date - (make_date(year(x.date) + o.off, h.month, 1) + (h.day - 1)) END AS d
  FROM dates x, holiday_dates h, (VALUES (-1), (0), (1)) o(off)
),
best AS (
  SELECT date, holiday, CAST(arg_min(d, abs(d) * 10 + off + 1) AS INTEGER) AS days
  FROM dd WHERE d IS NOT NULL GROUP BY date, holiday
)
SELECT date, holiday, days FROM best
