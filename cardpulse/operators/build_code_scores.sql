-- Per dictionary and training code: cosine of the description embedding to the male and
-- female anchor centroids and their difference, rounded half up to 6 decimals.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split, mcc_code_desc, tr_type_desc,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, dictionary AS (
  SELECT 'mcc' AS dict, CAST(mcc_code AS INTEGER) AS code,
         first(mcc_code_desc ORDER BY t ASC NULLS LAST, mcc_code_desc ASC NULLS FIRST) AS description
  FROM tx WHERE split = 'train' GROUP BY mcc_code
  UNION ALL
  SELECT 'tr', CAST(tr_type AS INTEGER), first(tr_type_desc ORDER BY t ASC NULLS LAST, tr_type_desc ASC NULLS FIRST)
  FROM tx WHERE split = 'train' GROUP BY tr_type
),
wv AS (SELECT token, CAST(vector AS DOUBLE[]) AS vec,
              sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS n FROM word_vectors),
dim AS (SELECT max(len(vector)) AS d FROM word_vectors),
toks AS (
  SELECT dict, code, unnest(regexp_extract_all(lower(description), '\p{L}+')) AS token FROM dictionary
  WHERE NOT (description IS NULL OR regexp_full_match(description, '\s*') OR lower(trim(description)) IN ('nan', 'н/д'))
),
found AS (SELECT t.dict, t.code, list_transform(w.vec, lambda x: x / (w.n + 1e-9)) AS u FROM toks t JOIN wv w ON t.token = w.token),
cells AS (SELECT dict, code, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM found),
emb AS (SELECT dict, code, list(m ORDER BY i) AS vec FROM (SELECT dict, code, i, avg(x) AS m FROM cells GROUP BY ALL) GROUP BY dict, code),
known AS (SELECT dict, code, count(*) AS k FROM found GROUP BY dict, code),
embedded AS (
  SELECT d.dict, d.code, d.description,
         coalesce(e.vec, list_transform(range((SELECT d FROM dim)), lambda x: 0.0)) AS vector,
         CAST(coalesce(k.k, 0) AS INTEGER) AS known
  FROM dictionary d LEFT JOIN emb e ON d.dict = e.dict AND d.code = e.code
  LEFT JOIN known k ON d.dict = k.dict AND d.code = k.code
),
aw AS (SELECT DISTINCT anchor, token FROM anchor_words),
ak AS (SELECT a.anchor, list_transform(w.vec, lambda x: x / w.n) AS u FROM aw a JOIN wv w ON a.token = w.token WHERE w.n > 0),
acells AS (SELECT anchor, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM ak),
amean AS (SELECT anchor, list(m ORDER BY i) AS vec FROM (SELECT anchor, i, avg(x) AS m FROM acells GROUP BY ALL) GROUP BY anchor),
aused AS (SELECT anchor, count(*) AS k FROM ak GROUP BY anchor),
centroids AS (
  SELECT a.anchor, coalesce(m.vec, list_transform(range((SELECT d FROM dim)), lambda x: 0.0)) AS vector,
         CAST(coalesce(u.k, 0) AS INTEGER) AS used
  FROM (SELECT DISTINCT anchor FROM aw) a LEFT JOIN amean m ON a.anchor = m.anchor LEFT JOIN aused u ON a.anchor = u.anchor
),
sims AS (
  SELECT e.dict, e.code, e.description,
         CASE WHEN list_sum(list_transform(e.vector, lambda x: x * x)) = 0 OR list_sum(list_transform(m.vector, lambda x: x * x)) = 0 THEN 0.0
              ELSE list_inner_product(e.vector, m.vector) / (sqrt(list_sum(list_transform(e.vector, lambda x: x * x))) * sqrt(list_sum(list_transform(m.vector, lambda x: x * x)))) END AS ms,
         CASE WHEN list_sum(list_transform(e.vector, lambda x: x * x)) = 0 OR list_sum(list_transform(f.vector, lambda x: x * x)) = 0 THEN 0.0
              ELSE list_inner_product(e.vector, f.vector) / (sqrt(list_sum(list_transform(e.vector, lambda x: x * x))) * sqrt(list_sum(list_transform(f.vector, lambda x: x * x)))) END AS fs
  FROM embedded e, (SELECT vector FROM centroids WHERE anchor = 'male') m, (SELECT vector FROM centroids WHERE anchor = 'female') f
),
scores AS (
  SELECT dict, code, description,
         CAST(floor(ms * 1e6 + 0.5) AS DOUBLE) / 1e6 AS male_sim,
         CAST(floor(fs * 1e6 + 0.5) AS DOUBLE) / 1e6 AS female_sim,
         CAST(floor((ms - fs) * 1e6 + 0.5) AS DOUBLE) / 1e6 AS gender_diff
  FROM sims
)
SELECT dict, code, description, male_sim, female_sim, gender_diff FROM scores
