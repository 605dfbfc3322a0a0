"""Batch scoring of prospects with the saved models: predictions, explanations, call lists and what-if analysis.

The decision threshold is the ``threshold`` argument if given, otherwise the one saved with the model, otherwise 0.5.
"""

import logging
from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callyield.features import FEATURES, INPUT_RANGES, export_name
from callyield.functions import reasons
from callyield.functions.decisions import (
    THRESHOLD,
    certainty_band,
    confidence,
    score_columns,
    round_metric,
    is_predicted_positive,
    prediction_label,
)
from callyield.functions.values import is_present, percent
from callyield.models.store import copy_trees, load_logistic, load_trees
from callyield.models.trees import TreeModel
from callyield.operators.evaluation import sweep_thresholds
from callyield.operators.frames import (
    collect_at_most,
    content_digest,
    model_inputs,
    reindex,
    explode_records,
    create_local_df,
    union_by_name,
)
from callyield.operators.ranking import (
    first_per_group,
    top_n,
    top_n_per_group,
    with_row_number_by_id,
)
from callyield.plans.inputs import read_examples, read_scored_prospects
from callyield.scratch import cached
from callyield.sources.exports import LINE_KEY, STATUS_OK, parse_by_header
from callyield.sources.incremental import AppendOnlyTable, KeyedTable
from callyield.sources.outputs import CSV, OutputFolder
from callyield.sources.tables import SCHEMAS, read_stored_columns, read_table

log = logging.getLogger(__name__)

LIST_SIZE = 20
MAX_SCENARIOS = 100_000
SCENARIOS_PER_SCAN = 256
BATCHES_PER_DELIVERY = 3

_PROFILE_COLUMNS = ("customer_id", "prospect_id", "manager_id", "listed_at")
_CUSTOMER_SCORE_SCHEMA = (
    "customer_id bigint, prospect_id bigint, manager_id bigint, listed_at timestamp_ntz, "
    "prediction string, probability double, confidence double"
)


def predict_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score prospects with the tree model and export each prediction with its input features.

    Rejects input that is missing a model feature. Writes ``predictions``, a CSV copy that uses the export column
    names, and the YES and NO counts.
    """
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir, threshold)
    prospects = read_stored_columns(spark, data_dir, "prospects")
    inputs = prospects.select("prospect_id", *model_inputs(prospects, model.features))
    scored = model.score(with_row_number_by_id(inputs, "prospect_id"))
    customer_ref = F.format_string("CUST_%03d", "position").alias("customer_ref")
    published = folder.publish(
        "predictions",
        scored.select(
            "prospect_id", customer_ref, *_prediction_columns(model), *model.features
        ),
    )

    exported = published.drop("prospect_id")
    folder.publish(
        "predictions_csv", exported.toDF(*map(export_name, exported.columns)), CSV
    )
    folder.publish("prediction_counts", _aggregate_by_prediction(published))
    return published


def tune_and_apply_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Tune the tree model's threshold for F1 on labelled data, in 1% steps, and use it to classify prospects.

    Ties go to the lowest threshold; if either class is missing, 50% is used. The model and tuned threshold are saved to
    ``model``, which any scoring job can use as its ``model_dir``. ``changed`` flags predictions that differ at 50%.
    """
    folder = OutputFolder(spark, output_dir)
    model_folder = OutputFolder(spark, model_dir or data_dir)
    scored_examples = load_trees(spark, model_folder.location).score(
        read_examples(spark, data_dir)
    )
    metrics = (
        folder.publish_small("thresholds", sweep_thresholds(scored_examples, []))
        .orderBy("threshold_pct")
        .collect()
    )
    best = (
        next(row for row in metrics if row.is_best)
        if metrics[0].tp and metrics[0].fp
        else metrics[50]
    )
    copy_trees(model_folder, folder / "model", best.threshold_pct / 100)

    tuned_model = load_trees(spark, (folder / "model").location)
    predictions = read_scored_prospects(spark, data_dir, tuned_model).select(
        "prospect_id",
        F.lit(best.threshold_pct).alias("threshold_pct"),
        F.lit(best.f1).alias("tuning_f1"),
        round_metric("probability").alias("probability"),
        prediction_label("probability", tuned_model.threshold).alias("prediction"),
        (
            is_predicted_positive("probability", tuned_model.threshold)
            != is_predicted_positive("probability")
        ).alias("changed"),
    )
    published = folder.publish("predictions", predictions)
    folder.publish("prediction_counts", _aggregate_by_prediction(published))
    return published


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score every valid line of the delivered export files, mapping columns by header name.

    Writes ``predictions``, a CSV copy that uses the export column names, a ``quarantine`` table of invalid lines, and
    the YES, NO and rejected counts. Returns every data line with its status and, for 'ok' lines, its prediction.
    """
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir, threshold)
    parsed = parse_by_header(read_table(spark, data_dir, "contact_lines"))
    is_valid = F.col("status") == STATUS_OK
    with cached(
        parsed.where("line_no > 1").withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        )
    ) as lines:
        tables = folder.publish_all(
            predictions=lambda: model.score(lines.where(is_valid)).select(
                *LINE_KEY, *_prediction_columns(model), *FEATURES
            ),
            quarantine=lambda: lines.where(~is_valid).select(
                *LINE_KEY, "raw_line", "status"
            ),
        )
    scored = tables["predictions"]
    rejected = tables["quarantine"].drop("raw_line")
    statuses = rejected.unionByName(
        scored.drop(*FEATURES).withColumn("status", F.lit(STATUS_OK)),
        allowMissingColumns=True,
    )
    counts = (
        statuses.fillna("rejected", ["prediction"])
        .groupBy("prediction")
        .agg(F.count("*").alias("lines"))
    )
    reindexed_counts = reindex(
        counts, "prediction", ["YES", "NO", "rejected"], ["lines"]
    )
    folder.publish("prediction_counts", reindexed_counts.drop("position"))
    folder.publish(
        "predictions_csv", scored.toDF(*map(export_name, scored.columns)), CSV
    )
    return statuses


def prediction_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return the count, mean probability and mean confidence of the tree model's YES and NO predictions."""
    model = load_trees(spark, model_dir or data_dir, threshold)
    return _aggregate_by_prediction(
        read_scored_prospects(spark, data_dir, model).withColumn(
            "prediction", prediction_label("probability", model.threshold)
        ),
        F.avg("probability").alias("mean_probability"),
        F.avg(confidence("probability")).alias("mean_confidence"),
    )


def saved_model_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score prospects with both saved models, flagging whether they agree and whether the tree model is uncertain."""
    model = load_trees(spark, model_dir or data_dir)
    scored = read_scored_prospects(spark, data_dir, model).withColumnRenamed(
        "probability", "tree"
    )
    thresholds = {"logistic": THRESHOLD, "tree": model.threshold}
    return (
        load_logistic(spark, model_dir or data_dir)
        .score(scored, "logistic")
        .select(
            "prospect_id",
            *(round_metric(name).alias(f"{name}_probability") for name in thresholds),
            *(
                prediction_label(name, thresholds[name]).alias(f"{name}_prediction")
                for name in thresholds
            ),
            (
                is_predicted_positive("logistic")
                == is_predicted_positive("tree", model.threshold)
            ).alias("agree"),
            (certainty_band("tree") == "middle").alias("ambiguous"),
        )
    )


def explain_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Write the top factors, an explanation and a recommendation for every prospect, as an audit trail."""
    model = load_trees(spark, model_dir or data_dir, threshold)
    with_factors = read_scored_prospects(spark, data_dir, model).select(
        "*", reasons.top_factors(threshold=model.threshold)
    )
    explanations = with_factors.select(
        "prospect_id",
        "top_factors",
        *reasons.explanation_columns(threshold=model.threshold),
    )
    return OutputFolder(spark, output_dir).publish("explanations", explanations)


def prospect_feature_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each feature's contribution to each prospect's log-odds, relative to the mean over all contacts.

    The ``contributions`` are exact Shapley values, in feature order. The result is empty if there are no contacts.
    """
    model = load_trees(spark, model_dir or data_dir)
    contacts = read_table(spark, data_dir, "contacts")
    prospects = read_table(spark, data_dir, "prospects").where(
        F.lit(not contacts.isEmpty())
    )
    contributions = model.explain(prospects, model.leaf_counts(contacts))
    columns = ["prospect_id", "baseline", "score", "contributions"]
    return OutputFolder(spark, output_dir).publish(
        "contributions", contributions.select(*columns)
    )


def severity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's active dashboard signals, positive and negative, with their severity."""
    signals = read_table(spark, data_dir, "prospects").select(
        "prospect_id", F.posexplode(reasons.active_signals())
    )
    return signals.selectExpr(
        "prospect_id", "pos + 1 AS position", "col.severity", "col.message"
    )


def sign_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and percentage of prospects that trigger each dashboard signal."""
    signal_counts = [
        F.count_if(reasons.signal(name)).alias(name) for name in reasons.SIGNAL_MESSAGES
    ]
    totals = read_table(spark, data_dir, "prospects").agg(
        F.count("*").alias("listed"), *signal_counts
    )
    return totals.select(
        explode_records(
            {
                "sign": name,
                "severity": severity,
                "prospects": F.col(name),
                "share_pct": percent(name, "listed"),
            }
            for name, (severity, _) in reasons.SIGNAL_MESSAGES.items()
        )
    )


def call_list(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return the highest-scoring customers, based on their latest profiles, with their top factors."""
    top_customers = top_n(
        _score_latest_profiles(spark, data_dir, model_dir), call_priority_order(), size
    )
    columns = ["position", "customer_id", "prospect_id", "manager_id", "probability"]
    return top_customers.select(*columns, reasons.top_factors("unrounded"))


def manager_call_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Write each relationship manager's highest-scoring customers, with their top factors."""
    assigned = _score_latest_profiles(spark, data_dir, model_dir).dropna(
        subset="manager_id"
    )
    top_customers = top_n_per_group(
        assigned, ["manager_id"], call_priority_order(), size
    )
    columns = ["manager_id", "position", "customer_id", "prospect_id", "probability"]
    call_lists = top_customers.select(*columns, reasons.top_factors("unrounded"))
    return OutputFolder(spark, output_dir).publish("call_lists", call_lists)


def upsert_customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score incoming profiles, upsert them into the customer scores table and return that table.

    Profiles are merged in id-range batches identified by content hash, so reruns are idempotent and an interrupted job
    resumes at the first unmerged batch. An older profile never overwrites a newer one. Profiles with a null
    ``customer_id`` are quarantined.
    """
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir, threshold)
    scores = KeyedTable(
        folder,
        "customer_scores",
        _CUSTOMER_SCORE_SCHEMA,
        ["customer_id"],
        _newest_first(),
    )
    quarantine = AppendOnlyTable(
        folder, "profiles_without_customer", SCHEMAS["prospects"], ["prospect_id"]
    )
    commit_markers = folder / "merged_batches"
    for batch in _split_by_id_range(
        read_table(spark, data_dir, "prospects"), BATCHES_PER_DELIVERY
    ):
        if commit_markers.has(digest := content_digest(batch)):
            log.info("batch %s is merged already", digest)
            continue
        quarantine.append(batch.where("customer_id IS NULL"))
        scores.merge(
            model.score(batch.where("customer_id IS NOT NULL")).select(
                *_PROFILE_COLUMNS, *_prediction_columns(model)
            )
        )
        commit_markers.publish_small(
            digest,
            create_local_df(spark, [(scores.changes.last_version,)], "batch bigint"),
        )
    return scores.read()


def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Rescore all prospects under each scenario and count the predictions that flip.

    A scenario overrides a subset of the features. Per-prospect probabilities are written to ``scenario_scores``.
    """
    model = load_trees(spark, model_dir or data_dir, threshold)
    scenarios = read_table(spark, data_dir, "scenarios")
    prospects = read_table(spark, data_dir, "prospects")
    batches = list(
        batched(
            collect_at_most(scenarios, MAX_SCENARIOS, "scenarios"), SCENARIOS_PER_SCAN
        )
    ) or [()]
    scores = union_by_name(
        _score_scenarios(batch, prospects, model) for batch in batches
    )
    published = OutputFolder(spark, output_dir).publish("scenario_scores", scores)
    positive_before, positive_after = (
        is_predicted_positive(name, model.threshold) for name in ("before", "after")
    )
    effects = published.groupBy("scenario_id").agg(
        F.count("*").alias("prospects"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.count_if(positive_after & ~positive_before).alias("to_yes"),
        F.count_if(positive_before & ~positive_after).alias("to_no"),
    )
    summary = scenarios.select("scenario_id", "title").join(
        F.broadcast(effects), "scenario_id", "left"
    )
    return summary.fillna(0, ["prospects", "to_yes", "to_no"])


def duration_response_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, step: int = 100
) -> DataFrame:
    """Compute the model's partial dependence on call duration per contact channel, at intervals of ``step`` seconds."""
    min_duration, max_duration = INPUT_RANGES["duration"]
    durations = list(range(min_duration, max_duration + 1, step))
    prospects = read_table(spark, data_dir, "prospects").where("contact IS NOT NULL")
    model = load_trees(spark, model_dir or data_dir)
    return (
        model.score_variants(
            prospects, [{"duration": seconds} for seconds in durations]
        )
        .select(
            "contact", F.posexplode_outer("probabilities").alias("index", "probability")
        )
        .groupBy("contact", (min_duration + F.col("index") * step).alias("duration"))
        .agg(
            F.count("*").alias("prospects"),
            F.avg("probability").alias("mean_probability"),
            F.count_if(is_predicted_positive("probability", model.threshold)).alias(
                "predicted_yes"
            ),
        )
    )


def call_priority_order() -> list[Column]:
    """Return the call list sort order: descending probability, with ties broken by customer id."""
    return [F.desc("probability"), F.asc("customer_id")]


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("listed_at"), F.desc("prospect_id")]


def _score_latest_profiles(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Return each customer's latest profile, scored before deduplication to avoid shuffling most features."""
    model = load_trees(spark, model_dir or data_dir)
    scored = read_scored_prospects(spark, data_dir, model).where(
        "customer_id IS NOT NULL"
    )
    latest_profiles = first_per_group(scored, ["customer_id"], _newest_first())
    return latest_profiles.withColumns(
        {"unrounded": F.col("probability"), "probability": round_metric("probability")}
    )


def _prediction_columns(model: TreeModel) -> list[Column]:
    return [
        prediction_label("probability", model.threshold).alias("prediction"),
        *score_columns(),
    ]


def _aggregate_by_prediction(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    counts = predictions.groupBy("prediction").agg(
        F.count("*").alias("prospects"), *extra_aggs
    )
    return reindex(counts, "prediction", ["YES", "NO"], ["prospects"]).drop("position")


def _score_scenarios(
    scenarios: Sequence[Row], prospects: DataFrame, model: TreeModel
) -> DataFrame:
    """Return each prospect's probability ``before`` and ``after`` applying each scenario's feature overrides."""
    variants = [
        {
            name: scenario[name]
            for name in FEATURES
            if isinstance(scenario[name], str) or is_present(scenario[name])
        }
        for scenario in scenarios
    ]
    scenario_ids = F.lit([scenario.scenario_id for scenario in scenarios]).cast(
        "array<bigint>"
    )
    return (
        model.score_variants(prospects, [{}, *variants])
        .select(
            "prospect_id",
            "probabilities",
            F.posexplode(scenario_ids).alias("index", "scenario_id"),
        )
        .selectExpr(
            "scenario_id",
            "prospect_id",
            "probabilities[0] AS before",
            "probabilities[index + 1] AS after",
        )
    )


def _split_by_id_range(prospects: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split prospects into ``num_batches`` id ranges. Each range filter is pushed down to the scan."""
    min_id, max_id = (
        bound or 0
        for bound in prospects.agg(F.min("prospect_id"), F.max("prospect_id")).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * index // num_batches
        for index in range(num_batches + 1)
    ]
    return [
        prospects.where(f"prospect_id BETWEEN {start} AND {end - 1}")
        for start, end in pairwise(boundaries)
    ]
