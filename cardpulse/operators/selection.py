"""Feature catalogue, ranking by importance, group counts and projection."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.config import AMOUNT_BAND_LABELS, DAY_PARTS, FEATURE_GROUPS

# Suffixes of the per-category time-profile (group C) and depth (group D) features.
MCC_TIME_SUFFIXES = ["morning_ratio", "afternoon_ratio", "evening_ratio", "night_ratio", "weekend_ratio",
                     "q25", "q75", "median"]
MCC_DEPTH_SUFFIXES = ["neg_ratio", "max_amount", "amount_cv", "cnt_ratio"]
# Group B: hour shares and signed extremes.
EXTRA_NAMES = [f"hour_share_{h}" for h in range(24)] + [
    "pos_min", "pos_max", "pos_median", "neg_min", "neg_max", "neg_median"]
# Group F: text-affinity features.
AFFINITY_NAMES = ["mcc_gender_diff_mean", "mcc_gender_diff_std", "mcc_male_sim_mean", "mcc_female_sim_mean",
                  "mcc_gender_diff_amt_wt", "tr_gender_diff_mean", "tr_gender_diff_std", "tr_male_sim_mean",
                  "tr_female_sim_mean"]
HOLIDAY_SUFFIXES = ["mean", "std", "near7"]


def base_names(mcc_codes: list[int], type_codes: list[int]) -> list[str]:
    """Group A in matrix order: entity profiles, pivots and target encodings."""
    names = ["tx_count", "amount_sum", "amount_mean", "amount_std", "amount_min", "amount_max",
             "amount_q25", "amount_q75", "amount_median", "amount_cv", "amount_range",
             "pos_count", "pos_sum", "pos_mean", "pos_std", "neg_count", "neg_sum", "neg_mean", "neg_std",
             "pos_ratio", "pos_neg_amount_ratio",
             "mcc_nunique", "tr_type_nunique", "term_missing_ratio",
             "hour_mean", "hour_std", "weekend_ratio", *[f"{p}_ratio" for p in DAY_PARTS], "month_nunique",
             *[f"dow{d}_ratio" for d in range(7)],
             "active_days", "tx_per_day", "amount_per_day", "avg_days_between_tx", "std_days_between_tx",
             "recent_ratio", "recent_amount_mean", "early_amount_mean", "amount_trend",
             "mcc_entropy", "tr_type_entropy",
             "weekend_amount_mean", "weekday_amount_mean", "wknd_wkdy_diff",
             *[f"bucket_{b}" for b in AMOUNT_BAND_LABELS]]
    for c in mcc_codes:
        names += [f"mcc{c}_cnt", f"mcc{c}_mean", f"mcc{c}_std"]
    names += [f"mcc{c}_share" for c in mcc_codes]
    for t in type_codes:
        names += [f"tr{t}_cnt", f"tr{t}_mean"]
    names += [f"tr{t}_share" for t in type_codes]
    names += ["mcc_code_te", "tr_type_te"]
    return names


def catalog(mcc_codes: list[int], detail_codes: list[int], type_codes: list[int],
            holiday_names: list[str]) -> list[tuple[str, str]]:
    """All candidate features in matrix order with their group."""
    out = [(n, "A_base") for n in base_names(mcc_codes, type_codes)]
    out += [(n, "B_extra") for n in EXTRA_NAMES]
    for c in detail_codes:
        out += [(f"mcc{c}_{s}", "C_mcc_time") for s in MCC_TIME_SUFFIXES]
        out += [(f"mcc{c}_{s}", "D_mcc_depth") for s in MCC_DEPTH_SUFFIXES]
    out = ([x for x in out if x[1] in ("A_base", "B_extra")]
           + [x for x in out if x[1] == "C_mcc_time"] + [x for x in out if x[1] == "D_mcc_depth"])
    out += [(f"hd_{h}_{s}", "E_holiday") for h in holiday_names for s in HOLIDAY_SUFFIXES]
    out += [(n, "F_gender_emb") for n in AFFINITY_NAMES]
    names = [n for n, _ in out]
    if len(set(names)) != len(names):
        raise ValueError("feature names clash")
    return out


def codes_in(features: list[str]) -> dict[str, list[int]]:
    """The codes in feature names, by the code list that yields such features: 'mcc', 'mcc_detail' or 'tr'."""
    kinds = {"mcc": ("mcc", ["cnt", "mean", "std", "share"]), "mcc_detail": ("mcc", MCC_TIME_SUFFIXES + MCC_DEPTH_SUFFIXES),
             "tr": ("tr", ["cnt", "mean", "share"])}
    return {kind: [int(m[1]) for f in features if (m := re.fullmatch(rf"{prefix}([0-9]+)_(?:{'|'.join(suffixes)})", f))]
            for kind, (prefix, suffixes) in kinds.items()}


def catalog_frame(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(i + 1, n, g) for i, (n, g) in enumerate(entries)],
                                 "position int, feature string, grp string")


def group_of(feature: Column, holiday_names: list[str]) -> Column:
    """Feature group from the name alone (exact, case-sensitive)."""
    time_re = r"^mcc[0-9]+_(" + "|".join(MCC_TIME_SUFFIXES) + r")$"
    depth_re = r"^mcc[0-9]+_(" + "|".join(MCC_DEPTH_SUFFIXES) + r")$"
    hol = [f"hd_{h}_{s}" for h in holiday_names for s in HOLIDAY_SUFFIXES]
    return (F.when(feature.isin(*EXTRA_NAMES), "B_extra")
            .when(feature.rlike(time_re), "C_mcc_time")
            .when(feature.rlike(depth_re), "D_mcc_depth")
            .when(feature.isin(*hol) if hol else F.lit(False), "E_holiday")
            .when(feature.isin(*AFFINITY_NAMES), "F_gender_emb")
            .otherwise("A_base"))


def top_features(importance: DataFrame, k: int = 200) -> DataFrame:
    """The k most important features ranked 1..k; ties by name (code-point order)."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    top = importance.select("feature", "importance").orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "feature",
                      F.col("importance").cast("bigint"))


def feature_group_counts(selected: DataFrame, holiday_names: list[str]) -> DataFrame:
    """Six rows (grp, n): selected features per group, 0 for empty groups."""
    g = group_of(F.col("feature"), holiday_names)
    counts = selected.agg(*[F.count_if(g == name).alias(name) for name in FEATURE_GROUPS])
    stack = ", ".join(f"'{name}', `{name}`" for name in FEATURE_GROUPS)
    return counts.select(F.expr(f"stack({len(FEATURE_GROUPS)}, {stack}) AS (grp, n)")).select(
        "grp", F.col("n").cast("bigint"))


def select_features(matrix: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project onto the chosen features in ranked order (plus ``keep`` columns first)."""
    missing = [n for n in names if n not in matrix.columns]
    if missing:
        raise ValueError(f"features not in the matrix: {missing[:5]}")
    return matrix.select(*(keep or []), *names)
