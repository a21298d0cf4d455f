"""Constants and defaults shared by the operators.

Values that define feature semantics (bands, day parts, smoothing, list sizes)
live here so that the standalone operators and the fused feature matrix agree.
"""

from __future__ import annotations

from dataclasses import dataclass

# Epsilon added to ratio denominators.
EPS = 1e-6

# Epsilon inside the entropy logarithm: -sum p * log2(p + 1e-9).
ENTROPY_EPS = 1e-9

# Epsilon added to a word vector's norm when a description is embedded.
EMBED_EPS = 1e-9

# Amount bands, closed on the right: (upper edge, label); the last band is open.
AMOUNT_BANDS = [(-10000.0, "vn"), (-1000.0, "n"), (0.0, "nz"), (1000.0, "sp"), (10000.0, "mp")]
AMOUNT_BAND_LAST = "lp"
AMOUNT_BAND_LABELS = ["vn", "n", "nz", "sp", "mp", "lp"]

# Day parts by hour of day: morning [6, 12), afternoon [12, 18), evening [18, 23), night otherwise.
DAY_PARTS = ["morning", "afternoon", "evening", "night"]

# Sentinel descriptions that mean "no description" (compared after trimming and lower-casing).
MISSING_TEXT_TOKENS = ["nan", "н/д"]
# The same sentinels as they are counted, case-sensitively, in the input quality report.
MISSING_TEXT_EXACT = ["NaN", "н/д"]

# Feature groups, in the order of the feature matrix.
FEATURE_GROUPS = ["A_base", "B_extra", "C_mcc_time", "D_mcc_depth", "E_holiday", "F_gender_emb"]

# Quality targets of a run: strict lower bounds on the rounded metrics.
AUC_TARGET = 0.88
ACCURACY_TARGET = 0.80


@dataclass(frozen=True)
class FeatureConfig:
    """Sizes and parameters of the feature families."""

    top_mcc_pivot: int = 60      # categories with count/mean/std/share columns
    top_mcc_detail: int = 20     # categories with time-profile and depth columns
    top_type_pivot: int = 25     # transaction types with count/mean/share columns
    smoothing: float = 20.0      # target-encoding smoothing weight
    n_folds: int = 5
    fold_seed: int = 42
    near_days: int = 7           # a row is "near" a holiday within this many days
    gap_bucket_seconds: int = 3600  # time slice that splits hot customers in gap statistics
    large_customer_rows: int = 100_000  # customers with more rows are never ordered whole in one task


@dataclass(frozen=True)
class TrainConfig:
    """Boosted-tree settings of the probe and of the fold ensemble."""

    probe_trees: int = 60        # trees of the probe's first fit; doubled while the validation loss still improves
    probe_max_iter: int = 3000
    patience: int = 10           # trees without a better validation loss that end the search
    least_gain: float = 0.0005   # a loss counts as better if it is less by this share
    budget_factor: float = 1.1
    max_depth: int = 4
    step_size: float = 0.1
    min_instances_per_node: int = 10
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    max_bins: int = 64
    n_select: int = 200
    n_folds: int = 5
    fold_seed: int = 42
    threshold: float = 0.5
