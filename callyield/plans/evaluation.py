"""Evaluation of saved models on current contacts, and of earlier models from their logged scores."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.campaign import is_labelled, is_subscribed
from callyield.functions.measures import (
    CONFUSION_COLUMNS,
    THRESHOLD_METRICS,
    POSITIVE_CLASS_METRICS,
    confusion_sums,
    metric_columns,
)
from callyield.models.store import load_logistic, load_trees, saved_models
from callyield.operators import comparison, evaluation
from callyield.operators.distributions import describe
from callyield.operators.frames import melt, reindex, explode_records
from callyield.operators.rates import rates_by_dimension
from callyield.operators.roc import RankedScores, bounded_auc, capture_by_budget
from callyield.operators.sampling import zero_hit_probability, draw_repeated_samples
from callyield.plans.inputs import (
    read_labelled_scores,
    read_contacts,
    read_examples,
    filter_valid_scores,
)
from callyield.plans.preparation import HOLDOUT_SHARE
from callyield.plans.segments import DIMENSIONS
from callyield.scratch import materialize
from callyield.session import run_concurrently
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import read_table

MODEL_KEY = ["model_name"]
SAVED_MODELS = ["logistic", "trees"]

# Probability bands of the dashboard gauge, mapped to their lower bounds.
GAUGE_BANDS = {"0-30": 0.0, "30-50": 0.3, "50-70": 0.5, "70-100": 0.7}


def score_with_saved_models(
    rows: DataFrame, model_dir: str, keep: list[str]
) -> DataFrame:
    """Score with both models in one scan, returning (``keep`` columns, model_name, probability) per row and model."""
    spark = rows.sparkSession
    scored_df = load_logistic(spark, model_dir).score(
        load_trees(spark, model_dir).score(rows, "trees"), "logistic"
    )
    return scored_df.unpivot(keep, SAVED_MODELS, "model_name", "probability")


def write_model_evaluation(
    examples_df: DataFrame, model_dir: str, folder: OutputFolder
) -> DataFrame:
    """Write ROC curves, confusion matrices, classification reports and top features, then the model comparison."""
    spark = folder.spark
    model_names = saved_models(folder.spark, model_dir)
    scored_df = (
        load_logistic(spark, model_dir).score(examples_df, "logistic")
        if "logistic" in model_names
        else examples_df
    )
    extra_tasks = []
    if "trees" in model_names:
        model = load_trees(spark, model_dir)
        scored_df, leaf_counts = model.score_and_count(
            scored_df, ["label", *model_names[:-1]], "trees"
        )
        extra_tasks.append(
            lambda: folder.publish_small(
                "feature_importance", model.top_features(examples_df, 15, leaf_counts)
            )
        )
    ranked = RankedScores.of(
        scored_df.unpivot("label", model_names, "model_name", "probability"), MODEL_KEY
    ).traced()

    def write_reports() -> DataFrame:
        scorecard_df = reindex(
            ranked.scorecard(),
            "model_name",
            model_names,
            [*CONFUSION_COLUMNS, *THRESHOLD_METRICS],
        )
        scorecard_df = materialize(scorecard_df.drop("position"))
        folder.publish(
            "confusion_matrices", evaluation.confusion_cells(scorecard_df, MODEL_KEY)
        )
        folder.publish(
            "classification_report", evaluation.class_report(scorecard_df, MODEL_KEY)
        )
        return scorecard_df

    comparison_df, *_ = run_concurrently(
        spark,
        write_reports,
        lambda: folder.publish("roc_curves", ranked.curve()),
        *extra_tasks,
    )
    return folder.publish("comparison", comparison_df)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the saved models' accuracy, precision, recall, F1 and AUC on held-out labelled contacts.

    Uses the test split saved with the models, or all labelled contacts for models from an earlier campaign.
    Raises ``ValueError`` if the models were trained on all current contacts, leaving no test rows.
    """
    examples_df = read_examples(spark, data_dir)
    model_folder = OutputFolder(spark, model_dir or data_dir)
    if model_folder.has("split") and not model_folder.read("split").isEmpty():
        if (test_df := model_folder.read("split").where("split = 'test'")).isEmpty():
            raise ValueError(
                f"the models in {model_folder.location} saw all contacts, so none is left to test them"
            )
        examples_df = examples_df.join(test_df, "contact_id", "left_semi")
    return write_model_evaluation(
        examples_df, model_folder.location, OutputFolder(spark, output_dir)
    )


def saved_tree_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved tree model's top 15 features by prediction change, measured on all current contacts."""
    return load_trees(spark, model_dir or data_dir).top_features(
        read_contacts(spark, data_dir)
    )


def staged_tree_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved tree model's log loss and F1 on current contacts after each boosting iteration."""
    return load_trees(spark, model_dir or data_dir).staged_metrics(
        read_examples(spark, data_dir)
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cells of each model's confusion matrix."""
    return evaluation.confusion_cells(_counts_by_model(spark, data_dir), MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return evaluation.class_report(_counts_by_model(spark, data_dir), MODEL_KEY)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with an always-negative baseline, showing how accuracy misleads on imbalanced classes."""
    return evaluation.compare_to_negative_baseline(
        _counts_by_model(spark, data_dir), MODEL_KEY
    )


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute each model's precision, recall and F1 with confidence intervals."""
    return evaluation.confidence_intervals(
        _counts_by_model(spark, data_dir), MODEL_KEY, level
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, precision, recall and F1 by job, contact channel and age group."""
    dimensions = ["job", "contact", "age_group"]
    long_df = melt(
        read_labelled_scores(spark, data_dir, *dimensions),
        dimensions,
        "dimension",
        [*MODEL_KEY, "probability", "label"],
    )
    counts_df = evaluation.confusion_counts(
        long_df.dropna(subset="value"), [*MODEL_KEY, "dimension", "value"]
    )
    return counts_df.select("*", *metric_columns(*POSITIVE_CLASS_METRICS))


def metrics_by_probability_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed subscription rate in each dashboard gauge band."""
    return evaluation.calibration(
        read_labelled_scores(spark, data_dir), MODEL_KEY, GAUGE_BANDS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 across decision thresholds and identify the threshold with the best F1."""
    return evaluation.sweep_thresholds(read_labelled_scores(spark, data_dir), MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return RankedScores.of(read_labelled_scores(spark, data_dir), MODEL_KEY).auc()


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_width: float = 0.002
) -> DataFrame:
    """Approximate each model's AUC without ranking scores, with tight bounds guaranteed to contain the exact value."""
    return bounded_auc(read_labelled_scores(spark, data_dir), MODEL_KEY, max_width)


def auc_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model and relationship manager."""
    scores_df = read_labelled_scores(spark, data_dir, "manager_id").dropna(
        subset="manager_id"
    )
    return RankedScores.of(scores_df, [*MODEL_KEY, "manager_id"]).auc()


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, dropping points that do not affect its shape."""
    return RankedScores.of(read_labelled_scores(spark, data_dir), MODEL_KEY).curve()


def call_budget_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the subscribers captured by calling the top 10%, 20%, etc. of contacts by score."""
    return capture_by_budget(
        read_labelled_scores(spark, data_dir),
        "contact_id",
        MODEL_KEY,
        range(10, 101, 10),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on five metrics over the contacts scored by every model, flagging the best for each metric."""
    common_df = comparison.filter_scored_by_all(
        materialize(read_labelled_scores(spark, data_dir)), "contact_id", "model_name"
    )
    return comparison.build_leaderboard(
        RankedScores.of(common_df, MODEL_KEY).scorecard(), "model_name"
    )


def campaign_gain(spark: SparkSession, data_dir: str, per: int = 10_000) -> DataFrame:
    """Compute each model pair's difference in captured subscribers and wasted calls, scaled to ``per`` contacts."""
    gains_df = comparison.pairwise_gains(
        read_labelled_scores(spark, data_dir), "contact_id", "model_name", per
    )
    return gains_df.withColumnsRenamed(
        {"extra_tp": "extra_subscribers", "extra_fp": "extra_wasted_calls"}
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise prediction agreement in the high-confidence bands and in the uncertain middle range."""
    scores_df = filter_valid_scores(read_table(spark, data_dir, "model_scores"))
    return comparison.pairwise_agreement(
        scores_df, "contact_id", "model_name"
    ).withColumnRenamed("rows", "contacts")


def small_sample_draws(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = 100,
    size: int = 200,
) -> DataFrame:
    """Evaluate each model on repeated small random samples to show the sampling variance of its metrics.

    Writes per-sample metrics to ``draws`` and their summary statistics to ``spread``. Returns the ``draws`` table.
    """
    folder = OutputFolder(spark, output_dir)
    metrics_df = folder.publish(
        "draws",
        _compute_sample_metrics(read_labelled_scores(spark, data_dir), draws, size),
    )
    folder.publish("spread", _summarise_sample_metrics(metrics_df))
    return metrics_df


def small_sample_spread(
    spark: SparkSession, data_dir: str, draws: int = 100, size: int = 200
) -> DataFrame:
    """Compute the mean, stddev and quartiles of each model's precision, recall and F1 across small random samples."""
    return _summarise_sample_metrics(
        _compute_sample_metrics(read_labelled_scores(spark, data_dir), draws, size)
    )


def rare_segment_risk(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Compute the probability that a small or test-sized sample has no contacts, or no subscribers, from a segment."""
    labelled_df = read_contacts(spark, data_dir).where(is_labelled())
    total_rows = labelled_df.count()
    sample_sizes = {
        "small": min(size, total_rows),
        "test": math.ceil(total_rows * HOLDOUT_SHARE),
    }
    sample_cols = explode_records(
        {"sample": name, "sample_rows": F.lit(rows).cast("bigint")}
        for name, rows in sample_sizes.items()
    )
    sample_rows = F.col("sample_rows")
    return (
        rates_by_dimension(labelled_df, DIMENSIONS, is_subscribed())
        .select(
            "dimension",
            "value",
            sample_cols,
            F.col("rows").alias("contacts"),
            F.col("positives").alias("subscribed"),
        )
        .withColumn(
            "expected_contacts",
            sample_rows.cast("double") * F.col("contacts") / total_rows,
        )
        .withColumn(
            "p_absent", zero_hit_probability(F.col("contacts"), sample_rows, total_rows)
        )
        .withColumn(
            "p_no_subscriber",
            zero_hit_probability(F.col("subscribed"), sample_rows, total_rows),
        )
    )


def _counts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(read_labelled_scores(spark, data_dir), MODEL_KEY)


def _compute_sample_metrics(cases: DataFrame, draws: int, size: int) -> DataFrame:
    samples_df = draw_repeated_samples(
        materialize(cases), "contact_id", "model_name", draws, size
    )
    counts_df = samples_df.groupBy(*MODEL_KEY, "draw").agg(
        F.sort_array(F.collect_list("contact_id")).alias("contact_ids"),
        *confusion_sums(F.col("label"), 1 - F.col("label")),
    )
    return counts_df.select(
        *MODEL_KEY,
        "draw",
        "contact_ids",
        F.expr("tp + fn AS positives"),
        *metric_columns(*POSITIVE_CLASS_METRICS),
    )


def _summarise_sample_metrics(draws: DataFrame) -> DataFrame:
    return describe(
        melt(draws, POSITIVE_CLASS_METRICS, "metric", MODEL_KEY), [*MODEL_KEY, "metric"]
    ).withColumnRenamed("n", "draws")
