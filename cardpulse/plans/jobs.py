"""Runnable jobs: each takes a session and a folder of Parquet tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

The folder holds ``card_tx`` (the raw feed) and its side tables
(``word_vectors``, ``anchor_words``, ``holiday_dates``, ``model_scores``,
``run_records``, ``feature_importance``). Jobs that must leave files behind
write them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import FEATURE_GROUPS, FeatureConfig, TrainConfig
from cardpulse.operators import (
    approx, categories, drift, encoding, evaluation, holidays, profiles, quality, runlog, selection, sequences,
    text,
)
from cardpulse.plans import comparisons, export, feature_matrix, saved_runs, train_score, training
from cardpulse.streaming import feed
from cardpulse.session import run_dir, stable_dir, written
from cardpulse.sources.scores import input_key, materialize_scores
from cardpulse.sources.tables import calendar_in_table_order, read_table, table_path, vector_dimension
from cardpulse.sources.transactions import (
    assert_consistent, clean, read_partitioned, read_raw, read_split_files, spread, stage, write_partitioned,
)

CONFIG = FeatureConfig()


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions of the folder's raw feed."""
    return clean(raw_transactions(spark, data_dir))


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions written once under the shared folder and read back."""
    return stage(transactions(spark, data_dir), run_dir(spark, "staged_transactions"))


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, spread over the session's cores when the scan cannot split it."""
    return spread(read_raw(spark, table_path(data_dir, "card_tx")))


def side_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------ entity profiles
def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.amount_stats(transactions(spark, data_dir))


def signed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signed_stats(transactions(spark, data_dir))


def code_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.code_diversity(transactions(spark, data_dir))


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.time_profile(transactions(spark, data_dir))


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_shares(transactions(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.activity_span(transactions(spark, data_dir))


def weekend_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekend_contrast(transactions(spark, data_dir))


def bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.bucket_shares(transactions(spark, data_dir))


def hour_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hour_shares(transactions(spark, data_dir))


def signed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signed_extremes(transactions(spark, data_dir))


def amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.amount_bands(transactions(spark, data_dir))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.calendar_flags(transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_segments(transactions(spark, data_dir))


# ------------------------------------------------------------ time and calendar
def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.gap_stats(transactions(spark, data_dir))


def recency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.recency_trend(transactions(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    return calendar_in_table_order(side_table(spark, data_dir, "holiday_dates"))


def holiday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return holidays.holiday_profile(transactions(spark, data_dir), calendar(spark, data_dir))


def holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return holidays.holiday_distance(transactions(spark, data_dir), calendar(spark, data_dir))


# ------------------------------------------------------------------ categories
def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CONFIG
    return categories.top_codes_report(transactions(spark, data_dir), c.top_mcc_pivot,
                                       c.top_mcc_detail, c.top_type_pivot)


def fitted_codes(tx: DataFrame, config: FeatureConfig = CONFIG) -> dict[str, list[int]]:
    """The frozen code lists: 'mcc' (pivot), 'mcc_detail' and 'tr'."""
    mcc = categories.fit_top_codes(tx, "mcc_code", max(config.top_mcc_pivot, config.top_mcc_detail))
    return {"mcc": mcc[:config.top_mcc_pivot], "mcc_detail": mcc[:config.top_mcc_detail],
            "tr": categories.fit_top_codes(tx, "tr_type", config.top_type_pivot)}


def mcc_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    return categories.mcc_pivot(tx, fitted_codes(tx)["mcc"])


def type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    return categories.type_pivot(tx, fitted_codes(tx)["tr"])


def mcc_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    return categories.mcc_time_profile(tx, fitted_codes(tx)["mcc_detail"])


def mcc_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    return categories.mcc_depth(tx, fitted_codes(tx)["mcc_detail"])


def category_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_entropy(transactions(spark, data_dir))


def unseen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.unseen_codes(transactions(spark, data_dir))


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.code_dictionary(raw_transactions(spark, data_dir))


# --------------------------------------------------------- spine and quality
def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_labels(transactions(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    assert_consistent(raw)
    return quality.input_quality_report(raw)


def load_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean and validate the raw feed, write it partitioned by split, return the table."""
    tx = transactions(spark, data_dir)
    assert_consistent(tx)
    out = out or run_dir(spark, "transactions")
    write_partitioned(tx, out)
    return read_partitioned(spark, out)


def import_split_files(spark: SparkSession, delivery: str, out: str | None = None) -> DataFrame:
    """Load a delivery of one header CSV per split into the typed table, written partitioned by split."""
    out = out or run_dir(spark, "imported_transactions")
    return stage(clean(read_split_files(spark, delivery)), out)


# ------------------------------------------------------------ target encoding
def train_folds(labels: DataFrame, config: FeatureConfig = CONFIG) -> DataFrame:
    """(customer_id, gender, fold) of the training customers."""
    train = labels.where(F.col("split") == "train").select("customer_id", "gender")
    folds = encoding.customer_folds(train, config.n_folds, config.fold_seed)
    return train.join(folds, "customer_id")


def customer_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = quality.customer_labels(transactions(spark, data_dir))
    return train_folds(labels).select("customer_id", "fold")


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir)
    labels = quality.customer_labels(tx).where(F.col("split") == "train")
    parts = [encoding.encoding_fit(tx, labels, code, CONFIG.smoothing).select(F.lit(d).alias("dict"), "*")
             for d, code in (("mcc", "mcc_code"), ("tr", "tr_type"))]
    return parts[0].unionByName(parts[1])


def target_encoding_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    labels, grains = encoding.label_counts(transactions(spark, data_dir))
    return encoding.target_encoding_oof(labels, train_folds(labels), grains, CONFIG.n_folds, CONFIG.smoothing)


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = transactions(spark, data_dir).where(F.col("split").isin("val", "test"))
    grains = {code: tx.groupBy("customer_id", code).agg(F.count(F.lit(1)).alias("n")) for code in ("mcc_code", "tr_type")}
    return encoding.apply_encodings(grains, target_encoding_fit(spark, data_dir))


# ------------------------------------------------------------------ text affinity
def anchor_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = side_table(spark, data_dir, "word_vectors")
    return text.anchor_centroids(side_table(spark, data_dir, "anchor_words"), vectors,
                                 vector_dimension(vectors))


def description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = side_table(spark, data_dir, "word_vectors")
    dictionary = categories.code_dictionary(raw_transactions(spark, data_dir))
    return text.description_vectors(dictionary, vectors, vector_dimension(vectors))


def compute_code_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = side_table(spark, data_dir, "word_vectors")
    dim = vector_dimension(vectors)
    centroids = text.collect_centroids(
        text.anchor_centroids(side_table(spark, data_dir, "anchor_words"), vectors, dim))
    dictionary = categories.code_dictionary(raw_transactions(spark, data_dir))
    return text.code_scores(dictionary, text.description_vectors(dictionary, vectors, dim), centroids)


def build_code_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score tables of the folder's inputs, reused when already written."""
    if path is None:
        inputs = [table_path(data_dir, name) for name in ("card_tx", "word_vectors", "anchor_words")]
        path = stable_dir(spark, "code_scores", input_key(spark, *inputs))
    return materialize_scores(spark, path, lambda: compute_code_scores(spark, data_dir))


def affinity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.affinity_profile(transactions(spark, data_dir), build_code_scores(spark, data_dir))


def weighted_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.weighted_affinity(transactions(spark, data_dir), build_code_scores(spark, data_dir))


# ------------------------------------------------------------------ evaluation
def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return side_table(spark, data_dir, "model_scores")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_labels(transactions(spark, data_dir))


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ensemble_predict(model_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.blended_auc(model_scores(spark, data_dir), labels(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = evaluation.scored_customers(model_scores(spark, data_dir), labels(spark, data_dir))
    return evaluation.classification_metrics(scored)


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_auc(model_scores(spark, data_dir), labels(spark, data_dir))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.holdout_report(model_scores(spark, data_dir), labels(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_report(model_scores(spark, data_dir), transactions(spark, data_dir))


# ------------------------------------------------------------ feature selection
def holiday_names(spark: SparkSession, data_dir: str) -> list[str]:
    return [n for n, _, _ in calendar(spark, data_dir)]


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.top_features(side_table(spark, data_dir, "feature_importance"), 200)


def feature_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = selection.top_features(side_table(spark, data_dir, "feature_importance"), 200)
    return selection.feature_group_counts(chosen, holiday_names(spark, data_dir))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = fitted_codes(transactions(spark, data_dir))
    entries = selection.catalog(codes["mcc"], codes["mcc_detail"], codes["tr"], holiday_names(spark, data_dir))
    return selection.catalog_frame(spark, entries)


# --------------------------------------------------------------------- run log
def run_records(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """The folder's run records, with those of the run log ``log`` if it is given."""
    records = side_table(spark, data_dir, "run_records")
    return records.unionByName(spark.read.parquet(log)) if log else records


def upsert_run_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The log with one live record per branch, written as a new table version."""
    latest = runlog.latest_records(side_table(spark, data_dir, "run_records"))
    out = out or run_dir(spark, "run_log")
    latest.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*runlog.RUN_COLUMNS)


def run_leaderboard(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """All experiments by test AUC, those that training runs left in ``log`` included."""
    return runlog.leaderboard(run_records(spark, data_dir, log))


def record_run(spark: SparkSession, data_dir: str, branch: str = "exp_2026_01_base_0", out: str | None = None,
               log: str | None = None) -> DataFrame:
    """Record the finished run's test quality and feature groups, and compare it with all other experiments.

    The updated log is written as a new table version; ``run_records`` stays as it is."""
    log = run_records(spark, data_dir, log)
    chosen = top_features(spark, data_dir)
    counts = {r["grp"]: r["n"] for r in selection.feature_group_counts(chosen, holiday_names(spark, data_dir)).collect()}
    groups = F.array(*[F.struct(F.lit(g).alias("grp"), F.lit(counts[g]).cast("int").alias("n")) for g in FEATURE_GROUPS])
    found = {"branch": F.lit(branch), "run_date": F.current_date().cast("string"), "recorded_at": F.localtimestamp(),
             **{f"{name}_score": F.col(name) for name in ("auc", "accuracy", "precision", "recall")},
             "n_features": F.lit(sum(counts.values())), "feature_groups": groups}
    record = holdout_report(spark, data_dir).select(
        *[found.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema])
    out = out or run_dir(spark, "run_log")
    runlog.replace_run(log, record).write.mode("errorifexists").parquet(out)
    return runlog.comparison(spark.read.parquet(out))


# ---------------------------------------------------------------------- export
def export_predictions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Test rows with their customer's blended prediction, written as a header CSV folder."""
    raw = raw_transactions(spark, data_dir)
    out = out or stable_dir(spark, "test_predictions", input_key(spark, *(table_path(data_dir, name) for name in ("card_tx", "model_scores"))))
    return export.export_predictions(spark, raw, model_scores(spark, data_dir), out)


# ------------------------------------------------------------- feature matrix
def feature_inputs(spark: SparkSession, data_dir: str, config: FeatureConfig = CONFIG):
    """Staged cleaned rows, code scores and the schema fitted on the training split."""
    with ThreadPoolExecutor() as pool:
        scoring = pool.submit(build_code_scores, spark, data_dir)
        tx = staged_transactions(spark, data_dir)
        scores = scoring.result()
    schema = feature_matrix.fit_schema(tx, calendar(spark, data_dir), config)
    return tx, scores, schema


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix, written once under the shared folder: a reader never computes it again."""
    tx, scores, schema = feature_inputs(spark, data_dir)
    return written(feature_matrix.feature_matrix(tx, scores, schema, CONFIG), "feature_matrix")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature blocks aligned to every customer, before catalogue ordering, written once under the shared folder."""
    tx, scores, schema = feature_inputs(spark, data_dir)
    spine, blocks = feature_matrix.feature_blocks(tx, scores, schema, CONFIG)
    return written(feature_matrix.assemble(spine, blocks), "assembled_features")


def select_features(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The k most important features of every customer, in ranked order, written once under the shared folder.

    Features of codes outside the fitted lists are computed like the others."""
    ranked = selection.top_features(side_table(spark, data_dir, "feature_importance"), k)
    names = [r["feature"] for r in ranked.orderBy("rank").collect()]
    tx, scores, schema = feature_inputs(spark, data_dir)
    matrix = feature_matrix.feature_matrix(tx, scores, schema.with_codes_of(names), CONFIG)
    return written(selection.select_features(matrix, names), "selected_features")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and split: distribution summary and standardised shift against train.

    The matrix is written under the shared folder first, so the summary reads a
    plain table instead of re-planning the feature joins.
    """
    out = run_dir(spark, "feature_drift")
    tx, scores, schema = feature_inputs(spark, data_dir)
    m = train_score.materialize(feature_matrix.feature_matrix(tx, scores, schema, CONFIG), f"{out}/feature_matrix")
    return drift.feature_drift(m, schema.names)


# ------------------------------------------------------------------ training
TRAIN = TrainConfig()


def materialized_matrix(spark: SparkSession, data_dir: str, out_dir: str):
    tx, scores, schema = feature_inputs(spark, data_dir)
    m = feature_matrix.feature_matrix(tx, scores, schema, CONFIG)
    return train_score.materialize(m, f"{out_dir}/feature_matrix"), schema


def _probe(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the feature matrix, the probe fitted on it and the feature importance under ``out``."""
    matrix, schema = materialized_matrix(spark, data_dir, out)
    train_score.fit_probe(spark, matrix, schema, out, TRAIN)


def _train(spark: SparkSession, data_dir: str, out: str, anew: bool = True) -> train_score.RunOutputs:
    """Train on the folder's feed and leave everything that later jobs read under ``out``.

    Unless all is to be done ``anew``, the matrix and the probe of an earlier run on the same tables are taken."""
    probed = out if anew else probed_run(spark, data_dir)
    if anew:
        _probe(spark, data_dir, out)
    matrix = spark.read.parquet(f"{probed}/feature_matrix")
    outputs = train_score.train_and_score(spark, matrix, train_score.read_schema(spark, probed), out, TRAIN, probed)
    target_encoding_fit(spark, data_dir).write.parquet(f"{out}/ensemble/encodings")
    build_code_scores(spark, data_dir).write.parquet(f"{out}/ensemble/code_scores")
    return outputs


def probed_run(spark: SparkSession, data_dir: str) -> str:
    """The folder with the matrix, probe and importance of the folder's present tables, fitted now if there is none."""
    return saved_runs.saved_or_trained(spark, data_dir, (CONFIG, TRAIN, "probe"), lambda out: _probe(spark, data_dir, out))


def trained_run(spark: SparkSession, data_dir: str) -> str:
    """The folder of a finished ensemble on the folder's present tables, trained now if there is none."""
    return saved_runs.saved_or_trained(spark, data_dir, (CONFIG, TRAIN), lambda out: _train(spark, data_dir, out, False))


def probe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probe's tree budget: best validation iteration and the loss curve."""
    return spark.read.parquet(f"{probed_run(spark, data_dir)}/probe")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate feature with the number of probe-model splits using it, ranked."""
    importance = spark.read.parquet(f"{probed_run(spark, data_dir)}/importance")
    return selection.top_features(importance, importance.count())


def fold_ensemble_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fold model: held-out customers, tree budget and feature count."""
    run = trained_run(spark, data_dir)
    ensemble = training.Ensemble.load(spark, f"{run}/ensemble")
    held = spark.read.parquet(f"{run}/held_out").groupBy("fold").agg(F.count(F.lit(1)).alias("held_out_customers"))
    return held.select(F.col("fold").cast("int"), F.col("held_out_customers").cast("bigint"),
                       F.lit(ensemble.budget).alias("trees"), F.lit(len(ensemble.names)).alias("n_features"))


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each fold model on its own held-out customers."""
    held = spark.read.parquet(f"{trained_run(spark, data_dir)}/held_out")
    a = evaluation.roc_auc(held, "proba", "gender", by=["fold"])
    return a.select(F.col("fold").cast("int"), F.round(F.col("auc"), 4).alias("auc"), "positives", "negatives")


def train_and_score(spark: SparkSession, data_dir: str, branch: str = "card_profiles", log: str | None = None) -> DataFrame:
    """Test customers with their blended probability and class.

    Leaves behind the importance ranking, the saved ensemble (models, feature
    order, tree budget, feature schema), the scored test transactions and a
    record in the run log ``log``, which ``run_leaderboard`` can read.
    """
    outputs = []
    out = saved_runs.train(spark, data_dir, (CONFIG, TRAIN), lambda out: outputs.append(_train(spark, data_dir, out)), (CONFIG, TRAIN, "probe"))
    o = outputs[0]
    export.write_csv(export.attach_predictions(raw_transactions(spark, data_dir), o.test_scores),
                     f"{out}/test_predictions")
    runlog.append_record(train_score.run_record(spark, branch, o, o.importance.count()), log or stable_dir(spark, "run_log", "records"))
    return train_score.materialize(o.predictions, f"{out}/predictions")


def score_new_customers(spark: SparkSession, data_dir: str, ensemble_dir: str | None = None) -> DataFrame:
    """Score every customer of the folder's feed with the saved ensemble in ``ensemble_dir``.

    Feature schema, target encodings and code scores are those saved with the
    ensemble, so the feed needs neither training rows nor labels and splits.
    Without ``ensemble_dir`` the folder's own ensemble is used, trained first if
    need be, and its test customers are scored as if they were new.
    """
    tx = transactions(spark, data_dir)
    if ensemble_dir is None:
        ensemble_dir, tx = f"{trained_run(spark, data_dir)}/ensemble", tx.where(F.col("split") == "test")
    tx = stage(tx.withColumns({"gender": F.lit(None).cast("int"), "split": F.lit("test")}), run_dir(spark, "new_transactions"))
    new = feature_matrix.feature_matrix(tx, spark.read.parquet(f"{ensemble_dir}/code_scores"), train_score.read_schema(spark, ensemble_dir), CONFIG,
                                        spark.read.parquet(f"{ensemble_dir}/encodings"))
    scores = training.Ensemble.load(spark, ensemble_dir).score(train_score.materialize(new, run_dir(spark, "new_features")))
    return evaluation.ensemble_predict(scores).select(
        "customer_id", F.col("proba_mean").alias("prediction_proba"), "prediction")


def compare_learners(spark: SparkSession, data_dir: str, k: int = 100, out: str | None = None) -> DataFrame:
    """Score the test customers by a linear model, a random forest and boosted trees on the same k best features.

    Per model, ``out``/comparison gets its test AUC, accuracy, training and scoring seconds, and number of features."""
    run, out = probed_run(spark, data_dir), out or run_dir(spark, "compare_learners")
    names = [r["feature"] for r in selection.top_features(spark.read.parquet(f"{run}/importance"), k).orderBy("rank").collect()]
    matrix = train_score.materialize(spark.read.parquet(f"{run}/feature_matrix").select("customer_id", "gender", "split", *names), f"{out}/features")
    trees = spark.read.parquet(f"{run}/probe").first()["budget"]
    scores = comparisons.fit_and_score(matrix, {name: (e, names) for name, e in comparisons.learners(TRAIN, trees).items()}, out)
    (comparisons.quality(scores, matrix).join(spark.read.parquet(f"{out}/times"), "model")
     .select("model", "auc", "accuracy", "train_s", "score_s", "n_features").coalesce(1).write.parquet(f"{out}/comparison"))
    return scores.select("model", "customer_id", F.col("proba").alias("prediction_proba"), (F.col("proba") >= TRAIN.threshold).cast("int").alias("prediction"))


def feature_group_gain(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score the test customers by boosted trees on the base features alone, with each other feature group, and on all.

    Per feature set, ``out``/summary gets its number of features, test AUC, accuracy and AUC gain over the base features."""
    run, out = probed_run(spark, data_dir), out or run_dir(spark, "feature_group_gain")
    sets = comparisons.feature_sets(train_score.read_schema(spark, run).catalog())
    matrix, trees = spark.read.parquet(f"{run}/feature_matrix"), spark.read.parquet(f"{run}/probe").first()["budget"]
    scores = comparisons.fit_and_score(matrix, {name: (training.gbt(TRAIN, trees, seed=0), names) for name, names in sets.items()}, out, parallel=len(sets))
    found = comparisons.quality(scores, matrix).join(spark.read.parquet(f"{out}/times"), "model")
    base = found.where(F.col("model") == FEATURE_GROUPS[0]).select(F.col("auc").alias("base"))
    (found.join(F.broadcast(base)).select(F.col("model").alias("feature_set"), "n_features", "auc", "accuracy", (F.col("auc") - F.col("base")).alias("gain"))
     .coalesce(1).write.parquet(f"{out}/summary"))
    return scores.select(F.col("model").alias("feature_set"), "customer_id", F.col("proba").alias("prediction_proba"))


# ------------------------------------------------------------------ approximate
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(transactions(spark, data_dir))


def approx_code_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    return approx.approx_code_diversity(raw)


# ------------------------------------------------------------------ streaming
def streaming_load_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into the cleaned table in ``out``, by default a folder kept for this feed.

    A later call goes on where the last one stopped and reads only files that have arrived since."""
    table = table_path(data_dir, "card_tx")
    out = out or stable_dir(spark, "streaming_transactions", feed.feed_key(spark, table))
    feed.ingest(feed.stream_raw(spark, table), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return feed.read_ingested(spark, f"{out}/table")


def streaming_activity_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running per-customer activity profile in ``out``, by default a folder kept for this feed.

    A stateful stream keeps it in update mode; a later call goes on where the last one stopped."""
    table = table_path(data_dir, "card_tx")
    out = out or stable_dir(spark, "streaming_activity", feed.feed_key(spark, table))
    feed.track_activity(feed.stream_raw(spark, table), f"{out}/profile", f"{out}/checkpoint").awaitTermination()
    return feed.read_activity(spark, f"{out}/profile")
