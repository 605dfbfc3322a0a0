"""Incrementally update tables and metrics as calls, export lines and scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.campaign import is_labelled, label, is_subscribed
from callyield.functions.measures import POSITIVE_CLASS_METRICS, metric_columns
from callyield.functions.times import truncate_to_date, interval_seconds
from callyield.functions.values import percent
from callyield.operators.evaluation import confusion_counts
from callyield.operators.frames import create_empty_df
from callyield.plans.ingest import LineLoader
from callyield.plans.inputs import filter_valid_scores
from callyield.plans.reports import headline_figures
from callyield.sources.incremental import AppendOnlyTable, KeyedTable
from callyield.sources.outputs import OutputFolder
from callyield.streaming.runner import (
    JoinSide,
    read_stream,
    run,
    run_join,
    start,
    await_queries,
)

LATE_AFTER_SECONDS = 24 * 60 * 60

_WEEKLY_SCHEMA = (
    "model_name string, week_start date, tp bigint, fp bigint, fn bigint, tn bigint, "
    "precision double, recall double, f1 double"
)


def stream_ingest_contact_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming export line exactly once, quarantine invalid lines, and return the loaded table."""
    folder = OutputFolder(spark, output_dir)
    loader = LineLoader(folder)
    run(read_stream(spark, data_dir, "contact_lines"), folder, loader.load)
    return loader.loaded.read()


def stream_dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard KPIs after each batch of calls. The streaming state is three running totals."""
    folder = OutputFolder(spark, output_dir)
    contacts = read_stream(spark, data_dir, "contacts")
    run(
        headline_figures(contacts),
        folder,
        lambda kpis_df, _: folder.publish("headline_figures", kpis_df),
        "complete",
    )
    if not folder.has("headline_figures"):
        return headline_figures(create_empty_df(spark, contacts.schema))
    return folder.read("headline_figures")


def stream_daily_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain subscription rates per day and job. Calls loaded over a day late are counted and stored separately.

    No watermark is used because late calls must still be counted for their day. The state is one row per day and job.
    """
    folder = OutputFolder(spark, output_dir)
    contacts = read_stream(spark, data_dir, "contacts").where(
        "contact_ts IS NOT NULL AND job IS NOT NULL"
    )
    is_late = F.col("loaded_at") > F.col("contact_ts") + interval_seconds(
        LATE_AFTER_SECONDS
    )
    on_time_count = F.count_if(~is_late)
    subscribed_count = F.count_if(~is_late & is_subscribed())
    rates = contacts.groupBy(
        truncate_to_date("contact_ts").alias("contact_day"), "job"
    ).agg(
        on_time_count.alias("contacts"),
        subscribed_count.alias("subscribed"),
        percent(subscribed_count, on_time_count).alias("rate_pct"),
        F.count_if(is_late).alias("late_contacts"),
    )
    rates_table = KeyedTable(
        folder, "daily_rates", rates.schema, ["contact_day", "job"]
    )
    late_calls = AppendOnlyTable(
        folder, "late_contacts", contacts.schema, ["contact_id"]
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if rates_table.has_merged(batch_id):
            # Spark commits aggregation state only when a batch is evaluated, so force evaluation of replayed batches.
            updates_df.write.save(format="noop", mode="append")
        rates_table.merge(updates_df, batch_id)

    await_queries(
        start(rates, folder, write_batch, "update"),
        start(
            contacts.where(is_late), folder, late_calls.insert, "append", name="late"
        ),
    )
    return rates_table.read()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join scores to outcomes in any arrival order, and maintain each model's weekly precision, recall and F1."""
    folder = OutputFolder(spark, output_dir)
    keys = ["model_name", "week_start"]
    scores = filter_valid_scores(read_stream(spark, data_dir, "model_scores"))
    outcomes = (
        read_stream(spark, data_dir, "contacts")
        .where(is_labelled() & F.isnotnull("contact_ts"))
        .select(
            "contact_id",
            label(),
            F.trunc(truncate_to_date("contact_ts"), "week").alias("week_start"),
        )
    )
    weekly_metrics = KeyedTable(folder, "weekly_measures", _WEEKLY_SCHEMA, keys)

    def write_batch(_: DataFrame, joined_df: DataFrame, batch_id: int) -> None:
        weekly_metrics.add(
            confusion_counts(joined_df, keys),
            batch_id,
            metric_columns(*POSITIVE_CLASS_METRICS),
        )

    run_join(
        JoinSide(
            "scores",
            scores,
            ["contact_id", "model_name"],
            lambda batch_df: batch_df.distinct(),
        ),
        JoinSide("outcomes", outcomes, ["contact_id"]),
        lambda scores_df, outcomes_df: scores_df.join(outcomes_df, "contact_id"),
        folder,
        write_batch,
    )
    return weekly_metrics.read()
