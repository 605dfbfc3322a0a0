"""Resumable end-to-end pipeline from contacts to predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.decisions import is_predicted_positive
from callyield.functions.measures import ALL_METRICS, CONFUSION_COLUMNS, case_count
from callyield.models.boosting import BoostingSettings
from callyield.models.store import save_split
from callyield.operators.frames import content_digest, create_empty_df, create_local_df
from callyield.plans.evaluation import write_model_evaluation, score_with_saved_models
from callyield.plans.inputs import read_examples
from callyield.plans.preparation import preprocess_contacts
from callyield.plans.reports import eda_report
from callyield.plans.scoring import predict_customers
from callyield.plans.training import has_both_classes, train_both
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import read_table

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "model_name string, train_rows bigint, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, precision double, recall double, f1 double, roc_auc double, "
    "prospects_scored bigint, prospects_yes bigint"
)


def train_evaluate_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Profile and split the contacts, train both models, evaluate them on the test split and score the prospects.

    Each phase writes to its own subfolder and depends on earlier phases only through their persisted output. A rerun
    with the same ``output_dir``, input data and settings resumes from the first incomplete phase; if the data or
    settings changed, it starts over. Returns one summary row per model, or an empty DataFrame unless the labelled
    contacts contain both classes.
    """
    if not has_both_classes(read_examples(spark, data_dir)):
        return create_empty_df(spark, _SUMMARY_SCHEMA)
    run_folder = OutputFolder(spark, output_dir)
    split_folder = run_folder / "split"
    model_dir = (run_folder / "models").location

    def train_models(folder: OutputFolder) -> None:
        train_both(split_folder.read("train"), folder, settings)
        save_split(folder, split_folder.read("train").union(split_folder.read("test")))

    phases = {
        "profile": lambda folder: eda_report(spark, data_dir, folder.location),
        "split": lambda folder: preprocess_contacts(
            spark, data_dir, folder.location, settings.seed
        ),
        "models": train_models,
        "evaluation": lambda folder: write_model_evaluation(
            split_folder.read("test"), model_dir, folder
        ),
        "predictions": lambda folder: predict_customers(
            spark, data_dir, folder.location, model_dir
        ),
        "summary": lambda folder: folder.publish(
            "models", _build_summary(run_folder, data_dir)
        ),
    }
    digests = [
        content_digest(read_table(spark, data_dir, name))
        for name in ("contacts", "prospects")
    ]
    fingerprint = " ".join([*digests, repr(settings)])
    num_completed = (
        dict(run_folder.read("phases").collect()).get(fingerprint, 0)
        if run_folder.has("phases")
        else 0
    )

    def save_progress(count: int) -> None:
        run_folder.publish_small(
            "phases",
            create_local_df(
                spark, [(fingerprint, count)], "fingerprint string, finished int"
            ),
        )

    if not num_completed:
        save_progress(0)
    for phase_number, (name, run_phase) in enumerate(phases.items(), 1):
        log.info(
            "phase %s: %s",
            name,
            "running" if phase_number > num_completed else "done earlier",
        )
        if phase_number > num_completed:
            run_phase(run_folder / name)
            save_progress(phase_number)
    return (run_folder / "summary").read("models")


def _build_summary(run_folder: OutputFolder, data_dir: str) -> DataFrame:
    scored_df = score_with_saved_models(
        read_table(run_folder.spark, data_dir, "prospects"),
        (run_folder / "models").location,
        [],
    )
    prediction_counts_df = scored_df.groupBy("model_name").agg(
        F.count("*").alias("prospects_scored"),
        F.count_if(is_predicted_positive("probability")).alias("prospects_yes"),
    )
    split_sizes = [
        F.lit((run_folder / "split").read("train").count())
        .cast("bigint")
        .alias("train_rows"),
        case_count().alias("test_rows"),
    ]
    metrics_df = (
        (run_folder / "evaluation")
        .read("comparison")
        .select("model_name", *split_sizes, *CONFUSION_COLUMNS, *ALL_METRICS)
    )
    return metrics_df.join(
        F.broadcast(prediction_counts_df), "model_name", "left"
    ).fillna(0, ["prospects_scored", "prospects_yes"])
