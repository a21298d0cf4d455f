"""Label-balanced customer folds and smoothed target encoding of codes.

A code's encoding over a set of customers is (label_sum + s * prior) /
(rows + s), where rows and label_sum run over those customers' transactions
and the prior is the mean label over the customers themselves. A code absent
from the set gets the prior, which the same formula yields with rows = 0.

Out-of-fold encodings come from one aggregate by (code, fold): the map for
fold f is "all training rows minus fold f", so five refits cost one pass. All
per-code tables are broadcast when the measured number of codes keeps them
within the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.joins import distinct_counts, lookup_side
from cardpulse.operators.profiles import ENTITY
from cardpulse.operators.quality import label_aggregates, labels_of
from cardpulse.session import written

ALL_TRAIN = -1  # fold key of customers encoded with the map of all training customers


def customer_folds(labels: DataFrame, k: int = 5, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Assign each customer of ``labels`` (customer_id, gender) to one of k folds.

    Customers are ordered within their label by a seeded hash; the i-th gets fold
    (i - 1) mod k, so fold sizes per label differ by at most one. To keep a label
    from landing in one task, the order is computed inside hash buckets and shifted
    by the cumulative size of the earlier buckets, a small (label, bucket) table.
    """
    h = F.xxhash64(F.lit(str(seed)), F.col(ENTITY))
    c = (labels.select(ENTITY, "gender").distinct()
         .select(ENTITY, "gender", h.alias("_h"), F.pmod(h, F.lit(buckets)).alias("_b")))
    sizes = c.groupBy("gender", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("gender").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("gender", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("gender", "_b").orderBy("_h", ENTITY)
    ranked = c.select(ENTITY, "gender", "_b", F.row_number().over(within).alias("_rn"))
    return (ranked.join(F.broadcast(offsets), ["gender", "_b"])
            .select(ENTITY, F.pmod(F.col("_off") + F.col("_rn") - 1, F.lit(k)).cast("int").alias("fold")))


def label_counts(tx: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Labels per customer, and rows and label sums per customer and code, from one pass over ``tx``.

    Returns the customers (customer_id, gender, split, n_rows) and for each code column its
    (customer_id, code, n, label_sum). One aggregate over grouping sets gives all three; it is written once."""
    codes = ["mcc_code", "tr_type"]
    sets = [[F.col(ENTITY), F.col(c)] for c in codes] + [[F.col(ENTITY)]]
    found = written(tx.groupingSets(sets, ENTITY, *codes).agg(
        F.grouping_id().alias("without"), F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("gender").cast("bigint")).alias("label_sum"),
        *label_aggregates()), "label_counts")
    per_code = {c: found.where(F.col("without") == bit).select(ENTITY, c, F.col("n_rows").alias("n"), "label_sum")
                for c, bit in zip(codes, (1, 2), strict=True)}
    return labels_of(found.where(F.col("without") == 3)), per_code


def _prior(labels: DataFrame) -> float:
    r = labels.agg(F.avg(F.col("gender").cast("double")).alias("p")).first()
    if r["p"] is None:
        raise ValueError("no training customers to fit an encoding on")
    return float(r["p"])


def encoding_fit(tx: DataFrame, labels: DataFrame, code: str, smoothing: float = 20.0) -> DataFrame:
    """Per code of the training rows: rows, label_sum, prior and encoding.

    ``labels`` holds the training customers (customer_id, gender); the prior is
    their mean label.
    """
    prior = _prior(labels)
    train = tx.where(F.col("split") == "train")
    g = train.groupBy(code).agg(F.count(F.lit(1)).alias("rows"),
                                F.sum(F.col("gender").cast("bigint")).alias("label_sum"))
    return g.select(F.col(code).cast("int").alias("code"), F.col("rows").cast("bigint"),
                    F.col("label_sum").cast("bigint"), F.lit(prior).alias("prior"),
                    ((F.col("label_sum") + F.lit(smoothing * prior)) / (F.col("rows") + F.lit(smoothing)))
                    .alias("encoding"))


def fold_priors(train_folds: DataFrame, k: int) -> DataFrame:
    """(fold_key, prior): the prior of each out-of-fold map and of the all-training map (-1).

    Built lazily from a per-fold table of k rows, so planning runs no job.
    """
    per = train_folds.groupBy("fold").agg(F.count(F.lit(1)).alias("c"),
                                          F.sum(F.col("gender").cast("double")).alias("g"))
    grid = (per.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("fold", F.struct("c", "g")))).alias("m"),
                              F.sum("c").alias("C"), F.sum("g").alias("G"))
            .select("m", "C", "G", F.explode(F.array(*[F.lit(f) for f in [ALL_TRAIN, *range(k)]])).alias("fold_key")))
    own_c = F.coalesce(F.col("m")[F.col("fold_key")]["c"], F.lit(0))
    own_g = F.coalesce(F.col("m")[F.col("fold_key")]["g"], F.lit(0.0))
    rest = F.when(F.col("fold_key") == ALL_TRAIN, F.col("G") / F.col("C")).otherwise(
        F.when(F.col("C") > own_c, (F.col("G") - own_g) / (F.col("C") - own_c)).otherwise(F.col("G") / F.col("C")))
    return grid.select("fold_key", rest.alias("prior"))


def oof_maps(grain: DataFrame, code: str, train_folds: DataFrame, k: int, priors: DataFrame,
             smoothing: float = 20.0, customers: int | None = None) -> DataFrame:
    """(code, fold_key, enc): the map of every out-of-fold set and of all training customers.

    ``customers`` bounds the rows of ``train_folds``; within the broadcast limit
    the fold table is broadcast and the (customer, code) rows stay in place.
    """
    folds = train_folds.select(ENTITY, "fold")
    if customers is not None:
        folds = lookup_side(folds, customers)
    by_fold = (grain.join(folds, ENTITY)
               .groupBy(code, "fold").agg(F.sum("n").alias("nf"), F.sum("label_sum").alias("sf")))
    # A code has at most k folds, so its counts fit one small map beside their totals.
    totals = by_fold.groupBy(code).agg(F.map_from_entries(F.collect_list(F.struct("fold", F.struct("nf", "sf")))).alias("m"),
                                       F.sum("nf").alias("N"), F.sum("sf").alias("S"))
    keys = F.explode(F.array(*[F.lit(f) for f in list(range(k)) + [ALL_TRAIN]])).alias("fold_key")
    grid = totals.select("*", keys).join(F.broadcast(priors), "fold_key")
    nf, sf = (F.coalesce(F.col("m")[F.col("fold_key")][c], F.lit(0)) for c in ("nf", "sf"))
    own = F.col("fold_key") != ALL_TRAIN
    n_out = F.col("N") - F.when(own, nf).otherwise(F.lit(0))
    s_out = F.col("S") - F.when(own, sf).otherwise(F.lit(0))
    enc = (s_out + F.lit(smoothing) * F.col("prior")) / (n_out + F.lit(smoothing))
    return grid.select(code, "fold_key", enc.alias("enc"))


def encode_customers(grain: DataFrame, code: str, fold_keys: DataFrame, maps: DataFrame,
                     priors: DataFrame, name: str, map_rows: int, customers: int | None = None) -> DataFrame:
    """Mean over each customer's rows of their map's encoding of the row's code.

    ``fold_keys`` gives (customer_id, fold_key); a code missing from the map takes
    that map's prior. ``map_rows`` bounds the rows of ``maps`` and ``customers``
    those of ``fold_keys``.
    """
    if customers is not None:
        fold_keys = lookup_side(fold_keys, customers)
    g = grain.join(fold_keys, ENTITY).join(F.broadcast(priors), "fold_key")
    e = g.join(lookup_side(maps, map_rows), [code, "fold_key"], "left")
    enc = F.coalesce(F.col("enc"), F.col("prior"))
    return e.groupBy(ENTITY).agg((F.sum(F.col("n") * enc) / F.sum("n")).alias(name))


def fold_keys(labels: DataFrame, train_folds: DataFrame) -> DataFrame:
    """(customer_id, gender, fold, fold_key) for every customer: the fold for training ones, else -1."""
    return (labels.select(ENTITY, "gender").join(train_folds.select(ENTITY, "fold"), ENTITY, "left")
            .select(ENTITY, "gender", "fold", F.coalesce(F.col("fold"), F.lit(ALL_TRAIN)).alias("fold_key")))


def target_encoding_oof(labels: DataFrame, train_folds: DataFrame, grains: dict[str, DataFrame], k: int = 5,
                        smoothing: float = 20.0) -> DataFrame:
    """Per customer: fold (null outside training), mcc_code_te and tr_type_te.

    Training customers get the map and prior of the other folds; validation and
    test customers those of all training customers. ``labels`` is the customer
    spine (customer_id, gender, split); ``train_folds`` has (customer_id, gender,
    fold) for training customers; ``grains`` holds (customer_id, code, n, label_sum)
    for each code column. All are read several times, so they should be written tables.
    """
    keys = written(fold_keys(labels, train_folds), "fold_keys")
    train_folds = keys.where(F.col("fold").isNotNull())
    # One row per fold, so the priors can be literals in every later plan.
    priors = labels.sparkSession.createDataFrame(fold_priors(train_folds, k).collect(), "fold_key int, prior double")
    out = keys.select(ENTITY, "fold")
    # A map has at most (folds + 1) rows per distinct code; fold tables have
    # at most one row per customer.
    customers = labels.count()
    for code, name in (("mcc_code", "mcc_code_te"), ("tr_type", "tr_type_te")):
        maps = oof_maps(grains[code], code, train_folds, k, priors, smoothing, customers)
        enc = encode_customers(grains[code], code, keys.select(ENTITY, "fold_key"), maps, priors, name,
                               distinct_counts(grains[code], code)[code] * (k + 1), customers)
        out = out.join(enc, ENTITY, "left")
    return out.select(ENTITY, F.col("fold").cast("int"), "mcc_code_te", "tr_type_te")


def apply_encodings(grains: dict[str, DataFrame], fitted: DataFrame) -> DataFrame:
    """Per customer: mcc_code_te and tr_type_te from encodings fitted before.

    ``grains`` holds each code column's rows per customer and code, (customer_id, code, n). ``fitted`` has
    (dict, code, prior, encoding) with dict 'mcc' or 'tr'. A code that the training rows lacked takes the prior.
    """
    prior, parts = fitted.agg(F.max("prior")).first()[0], []
    for kind, code, name in (("mcc", "mcc_code", "mcc_code_te"), ("tr", "tr_type", "tr_type_te")):
        known = fitted.where(F.col("dict") == kind).select(F.col("code").alias(code), "encoding")
        mean = F.sum(F.col("n") * F.coalesce("encoding", F.lit(prior))) / F.sum("n")
        parts.append(grains[code].join(known, code, "left").groupBy(ENTITY).agg(mean.alias(name)))
    return parts[0].join(parts[1], ENTITY)
