"""Text affinity: centroids of two anchor word lists, mean word vectors of code
descriptions, cosine scores of each code against the two centroids, and the
per-customer affinity profiles built from those scores.

Vectors are averaged element by element with ``posexplode`` and a grouped
mean, so no description or word list is gathered into one task; only the
per-code result (one vector of the table's dimension) is assembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import EMBED_EPS
from cardpulse.functions import is_blank_text, round_half_up
from cardpulse.functions.vectors import cosine, literal_vector, norm, scale, zeros
from cardpulse.operators.joins import lookup_side
from cardpulse.operators.profiles import ENTITY, Family

# Token pattern: maximal runs of Unicode letters.
TOKEN_PATTERN = r"(\p{L}+)"
MAX_ANCHORS = 16


def _as_double_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("token", F.col("vector").cast("array<double>").alias("vector"))


def _mean_vectors(items: DataFrame, keys: list[str], dim: int) -> DataFrame:
    """Element-wise mean of the ``v`` vectors of ``items`` per key, with their count ``k``."""
    cells = items.select(*keys, F.posexplode("v").alias("pos", "x"))
    sums = cells.groupBy(*keys, "pos").agg(F.sum("x").alias("s"))
    counts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"))
    vec = (sums.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "s"))).alias("cells")))
    return (counts.join(vec, keys, "left")
            .select(*keys, "k", F.transform("cells", lambda c: c["s"] / F.col("k")).alias("mean")))


def anchor_centroids(anchors: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Per anchor list: the mean of its known, non-zero tokens' unit vectors (not
    renormalised), or zeros when none remain; ``used`` counts those tokens."""
    words = anchors.select("anchor", "token").distinct()
    known = (words.join(_as_double_vectors(vectors), "token")
             .select("anchor", "vector", norm(F.col("vector")).alias("n"))
             .where(F.col("n") > 0)
             .select("anchor", scale(F.col("vector"), F.try_divide(F.lit(1.0), F.col("n"))).alias("v")))
    means = _mean_vectors(known, ["anchor"], dim)
    return (words.select("anchor").distinct().join(means, "anchor", "left")
            .select("anchor", F.coalesce(F.col("mean"), zeros(dim)).alias("vector"),
                    F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("used")))


def collect_centroids(centroids: DataFrame) -> dict[str, list[float]]:
    """The centroids as driver-side lists; the anchor table is small and checked."""
    rows = centroids.limit(MAX_ANCHORS + 1).collect()
    if len(rows) > MAX_ANCHORS:
        raise ValueError(f"more than {MAX_ANCHORS} anchor lists")
    return {r["anchor"]: list(r["vector"]) for r in rows}


def description_vectors(dictionary: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Per (dict, code): mean of v / (|v| + 1e-9) over the description's known
    tokens (repeats counted), or zeros; ``known`` counts those tokens.

    Null, blank, 'NaN' and 'н/д' descriptions embed as zeros; case and
    surrounding white space never matter.
    """
    keys = ["dict", "code"]
    usable = dictionary.where(~is_blank_text("description"))
    tokens = usable.select(*keys, F.explode(
        F.regexp_extract_all(F.lower(F.col("description")), F.lit(TOKEN_PATTERN), 1)).alias("token"))
    found = (tokens.join(_as_double_vectors(vectors), "token")
             .select(*keys, scale(F.col("vector"), 1.0 / (norm(F.col("vector")) + F.lit(EMBED_EPS))).alias("v")))
    means = _mean_vectors(found, keys, dim)
    return (dictionary.select(*keys).join(means, keys, "left")
            .select(*keys, F.coalesce(F.col("mean"), zeros(dim)).alias("vector"),
                    F.coalesce(F.col("k"), F.lit(0)).cast("int").alias("known")))


def code_scores(dictionary: DataFrame, embedded: DataFrame, centroids: dict[str, list[float]],
                first: str = "male", second: str = "female") -> DataFrame:
    """Per (dict, code): cosine to the two centroids and their difference, rounded
    half up to 6 decimals; the description is kept as is."""
    if first not in centroids or second not in centroids:
        raise ValueError(f"anchor lists {first!r} and {second!r} are required")
    c1, c2 = literal_vector(centroids[first]), literal_vector(centroids[second])
    e = dictionary.join(embedded, ["dict", "code"])
    s1, s2 = cosine(F.col("vector"), c1), cosine(F.col("vector"), c2)
    return e.select("dict", "code", "description",
                    round_half_up(s1, 6).alias(f"{first}_sim"),
                    round_half_up(s2, 6).alias(f"{second}_sim"),
                    round_half_up(s1 - s2, 6).alias("gender_diff"))


# ------------------------------------------------------------ customer profiles
SCORE_COLUMNS = ("male_sim", "female_sim", "gender_diff")


def enrich_scores(tx: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach each row's category and type scores; codes without a score get 0.

    ``scores`` is (dict, code, male_sim, female_sim, gender_diff), one row per
    code and normally a written table; the lookups are broadcast when its row
    count is within the broadcast limit.
    """
    bound = scores.count()
    out = tx
    for d, code in (("mcc", "mcc_code"), ("tr", "tr_type")):
        s = scores.where(F.col("dict") == d).select(
            F.col("code").alias(code), *[F.col(c).alias(f"_{d}_{c}") for c in SCORE_COLUMNS])
        out = out.join(lookup_side(s, bound), code, "left")
    return out.select(*tx.columns, *[F.coalesce(F.col(f"_{d}_{c}"), F.lit(0.0)).alias(f"{d}_{c}")
                                     for d in ("mcc", "tr") for c in SCORE_COLUMNS])


def affinity_family() -> Family:
    aggs, out = {}, {}
    for d in ("mcc", "tr"):
        aggs[f"_{d}_gd_m"] = F.avg(f"{d}_gender_diff")
        aggs[f"_{d}_gd_s"] = F.stddev_samp(f"{d}_gender_diff")
        aggs[f"_{d}_ms_m"] = F.avg(f"{d}_male_sim")
        aggs[f"_{d}_fs_m"] = F.avg(f"{d}_female_sim")
        out[f"{d}_gender_diff_mean"] = F.coalesce(F.col(f"_{d}_gd_m"), F.lit(0.0))
        out[f"{d}_gender_diff_std"] = F.coalesce(F.col(f"_{d}_gd_s"), F.lit(0.0))
        out[f"{d}_male_sim_mean"] = F.coalesce(F.col(f"_{d}_ms_m"), F.lit(0.0))
        out[f"{d}_female_sim_mean"] = F.coalesce(F.col(f"_{d}_fs_m"), F.lit(0.0))
    return Family("affinity_profile", aggs, out)


def weighted_affinity_family() -> Family:
    w = F.abs(F.col("amount"))
    aggs = {"_wd": F.sum(w * F.col("mcc_gender_diff")), "_w": F.sum(w)}
    out = {"mcc_gender_diff_amt_wt": F.when(F.col("_w") > 0, F.col("_wd") / F.col("_w")).otherwise(F.lit(0.0))}
    return Family("weighted_affinity", aggs, out)


def affinity_profile(tx: DataFrame, scores: DataFrame) -> DataFrame:
    from cardpulse.operators.profiles import run_families
    return run_families(enrich_scores(tx, scores), [affinity_family()])


def weighted_affinity(tx: DataFrame, scores: DataFrame) -> DataFrame:
    from cardpulse.operators.profiles import run_families
    return run_families(enrich_scores(tx, scores), [weighted_affinity_family()])
