-- Per anchor list: mean of the unit vectors of its known, non-zero tokens, or zeros.
WITH wv AS (SELECT token, CAST(vector AS DOUBLE[]) AS vec,
              sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS n FROM word_vectors),
dim AS (SELECT max(len(vector)) AS d FROM word_vectors),
aw AS (SELECT DISTINCT anchor, token FROM anchor_words),
ak AS (SELECT a.anchor, list_transform(w.vec, lambda x: x / w.n) AS u FROM aw a JOIN wv w ON a.token = w.token WHERE w.n > 0),
acells AS (SELECT anchor, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM ak),
amean AS (SELECT anchor, list(m ORDER BY i) AS vec FROM (SELECT anchor, i, avg(x) AS m FROM acells GROUP BY ALL) GROUP BY anchor),
aused AS (SELECT anchor, count(*) AS k FROM ak GROUP BY anchor),
centroids AS (
  SELECT a.anchor, coalesce(m.vec, list_transform(range((SELECT d FROM dim)), lambda x: 0.0)) AS vector,
         CAST(coalesce(u.k, 0) AS INTEGER) AS used
  FROM (SELECT DISTINCT anchor FROM aw) a LEFT JOIN amean m ON a.anchor = m.anchor LEFT JOIN aused u ON a.anchor = u.anchor
)
SELECT anchor, vector, used FROM centroids
