"""Jobs that write the campaign's exploratory data analysis (EDA) and dashboard tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.features import (
    AGE_GROUPS,
    MONTHS,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)
from callyield.functions.campaign import NO, YES, is_labelled, is_subscribed
from callyield.functions.values import clip, percent
from callyield.operators import profile
from callyield.operators.distributions import describe, histogram
from callyield.operators.frames import reindex, explode_records, union_by_name
from callyield.operators.ranking import with_row_number
from callyield.operators.rates import extreme_segments, rates_by_dimension
from callyield.plans import profiling, segments
from callyield.plans.inputs import read_contacts
from callyield.plans.profiling import CONTENT_COLUMNS
from callyield.scratch import materialize
from callyield.session import run_concurrently
from callyield.sources.outputs import OutputFolder


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the campaign and write an overview, the tables for the standard charts, and the key findings.

    Returns the findings as (metric, item, value): table size, data quality counts, class balance, call duration by
    outcome, and subscription rates by job, housing loan and age group.
    Everything except the correlations and duplicate count derives from one materialized frequency table by outcome.
    """
    folder = OutputFolder(spark, output_dir)
    contacts = read_contacts(spark, data_dir)
    freq_df, duplicate_count, _ = run_concurrently(
        spark,
        lambda: materialize(
            profile.count_cells(contacts, [*CONTENT_COLUMNS, "age_group"], "y")
        ),
        lambda: profile.count_duplicates(contacts, CONTENT_COLUMNS).first().repeats,
        lambda: folder.publish(
            "correlation_pairs", profiling.correlation_pairs(spark, data_dir)
        ),
    )
    target_counts_df = freq_df.where("feature = 'y' AND y IS NOT NULL").selectExpr(
        "'y' AS column_name", "y AS value", "count"
    )
    clipped_duration = clip("number", 0, profiling.LONGEST_SHOWN_CALL)
    tables = folder.publish_all(
        numeric_summary=lambda: _numeric_summary(freq_df),
        age_histogram=lambda: _histogram(
            freq_df, "age", F.col("number"), profiling.AGE_BINS
        ),
        duration_histogram=lambda: _histogram(
            freq_df, "duration", clipped_duration, profiling.DURATION_BINS
        ),
        outcome_crosstabs=lambda: _crosstabs(freq_df),
        target_distribution=lambda: profile.rank_value_counts(target_counts_df),
        segment_rates=lambda: _segment_rates(freq_df),
        overview=lambda: _build_overview(freq_df, duplicate_count),
        call_lengths=lambda: _median_call_durations(freq_df),
    )
    duration_metrics_df = _to_metric_rows(
        tables["call_lengths"],
        ("median_duration", YES, F.col("median_yes")),
        ("median_duration", NO, F.col("median_no")),
        ("duration_ratio", "all", F.col("ratio")),
    )
    rates_df = tables["segment_rates"]
    best_job_df = extreme_segments(rates_df.where("dimension = 'job'"), min_rows=1)
    findings = [
        tables["overview"],
        duration_metrics_df,
        _to_metric_rows(
            rates_df,
            (F.concat("dimension", F.lit("_rate")), F.col("value"), F.col("rate_pct")),
        ),
        _to_metric_rows(
            best_job_df, ("top_job", F.col("best_value"), F.col("best_rate_pct"))
        ),
    ]
    return folder.publish("findings", union_by_name(findings))


def dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard tables: KPIs, subscription rates by job, age group and month, and the target distribution.

    Writes one table per panel and one row per categorical input option. Returns all panels' rows in display order.
    """
    contacts = read_contacts(spark, data_dir)
    rates_df = materialize(
        rates_by_dimension(contacts, [*segments.DIMENSIONS, "y"], is_subscribed())
    )

    def select_metric(dimension: str, metric: str = "rate_pct") -> DataFrame:
        return rates_df.where(F.col("dimension") == dimension).selectExpr(
            "value AS label", f"{metric} AS value"
        )

    panel_builders = {
        "kpi": lambda: _build_kpi_panel(contacts),
        "job": lambda: with_row_number(select_metric("job"), ["value", "label"]),
        "age_group": lambda: reindex(select_metric("age_group"), "label", AGE_GROUPS),
        "month": lambda: reindex(select_metric("month"), "label", MONTHS),
        "target": lambda: with_row_number(
            select_metric("y", "rows"), [F.desc("value"), "label"]
        ),
    }

    def build_panel(name: str) -> DataFrame:
        return panel_builders[name]().selectExpr(
            f"'{name}' AS panel", "label", "int(position)", "double(value)"
        )

    options_df = rates_df.where(
        F.col("dimension").isin(*CATEGORICAL_FEATURES)
    ).selectExpr("dimension AS feature", "value")
    tables = OutputFolder(spark, output_dir).publish_all(
        **{f"panel_{name}": partial(build_panel, name) for name in panel_builders},
        input_options=lambda: with_row_number(
            options_df, ["value"], ["feature"]
        ).select("feature", "position", "value"),
    )
    return union_by_name(tables[f"panel_{name}"] for name in panel_builders)


def headline_figures(contacts: DataFrame) -> DataFrame:
    """Aggregate batch or streaming contacts into one row of counts and class balance.

    ``no_pct`` treats every outcome other than yes as no.
    """
    totals_df = contacts.groupBy().agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("y") == YES).alias("yes_contacts"),
        F.count_if(F.col("y") == NO).alias("no_contacts"),
    )
    yes_pct = percent("yes_contacts", "contacts")
    return totals_df.withColumns(
        {
            "yes_pct": yes_pct,
            "no_pct": 100 - yes_pct,
            "imbalance": F.try_divide("no_contacts", "yes_contacts"),
        }
    )


def _build_kpi_panel(contacts: DataFrame) -> DataFrame:
    kpi_cols = {
        "total": "contacts",
        "yes_pct": "yes_pct",
        "no_pct": "no_pct",
        "imbalance": "imbalance",
    }
    records = (
        {"label": name, "position": position, "value": F.col(kpi_cols[name])}
        for position, name in enumerate(kpi_cols, 1)
    )
    return headline_figures(contacts).select(explode_records(records))


def _numeric_summary(freq_df: DataFrame) -> DataFrame:
    stats_df = describe(
        freq_df.withColumnRenamed("number", "value"), ["feature"], "count"
    )
    return reindex(stats_df, "feature", NUMERIC_FEATURES, ["n"]).drop("position")


def _histogram(freq_df: DataFrame, feature: str, value: Column, bins: int) -> DataFrame:
    counts_df = histogram(
        freq_df.where(F.col("feature") == feature), value, "y", [YES, NO], bins, "count"
    )
    return counts_df.withColumnRenamed("rows", "contacts")


def _median_call_durations(freq_df: DataFrame) -> DataFrame:
    durations_df = freq_df.where("feature = 'duration'").withColumnRenamed(
        "number", "duration"
    )
    return segments.median_durations(durations_df, [], "count")


def _crosstabs(freq_df: DataFrame) -> DataFrame:
    outcome_conditions = {
        NO: F.col("y") == NO,
        YES: is_subscribed(),
        "other": ~is_labelled(),
    }
    share_cols = [
        (_count_contacts(condition) / _count_contacts()).alias(f"{name}_share")
        for name, condition in outcome_conditions.items()
    ]
    return _aggregate_by_segment(
        freq_df.where("y IS NOT NULL"), _count_contacts().alias("contacts"), *share_cols
    )


def _segment_rates(freq_df: DataFrame) -> DataFrame:
    counts_df = _aggregate_by_segment(
        freq_df,
        _count_contacts().alias("rows"),
        _count_contacts(is_subscribed()).alias("positives"),
    )
    return counts_df.withColumn("rate_pct", percent("positives", "rows"))


def _aggregate_by_segment(freq_df: DataFrame, *aggregates: Column) -> DataFrame:
    segments_df = freq_df.where(
        F.col("feature").isin(*segments.CHART_DIMENSIONS) & F.isnotnull("text")
    )
    return segments_df.groupBy(
        F.col("feature").alias("dimension"), F.col("text").alias("value")
    ).agg(*aggregates)


def _build_overview(freq_df: DataFrame, duplicate_count: int) -> DataFrame:
    is_target = F.col("feature") == "y"
    subscriber_count = _count_contacts(is_target & is_subscribed())
    totals_df = freq_df.agg(
        _count_contacts(is_target).alias("rows"),
        F.lit(len(CONTENT_COLUMNS)).alias("columns"),
        _count_contacts(
            F.col("feature").isin(*CONTENT_COLUMNS)
            & F.isnull("text")
            & F.isnull("number")
        ).alias("missing"),
        F.lit(duplicate_count).alias("duplicates"),
        percent(subscriber_count, _count_contacts(is_target & F.isnotnull("y"))).alias(
            "yes_pct"
        ),
        F.try_divide(
            _count_contacts(is_target & (F.col("y") == NO)), subscriber_count
        ).alias("imbalance"),
    )
    return _to_metric_rows(
        totals_df, *((name, "all", F.col(name)) for name in totals_df.columns)
    )


def _count_contacts(condition: Column | bool = True) -> Column:
    """Sum the contact counts of the frequency table rows that match ``condition``, or 0 if none match."""
    return F.coalesce(F.sum(F.when(F.lit(condition), F.col("count"))), F.lit(0))


def _to_metric_rows(source: DataFrame, *findings: Sequence[Column | str]) -> DataFrame:
    return source.select(
        explode_records(
            {"metric": metric, "item": item, "value": value.cast("double")}
            for metric, item, value in findings
        )
    )
