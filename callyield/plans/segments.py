"""Subscription rates and call durations by segment.

Contacts are not deduplicated. Only the exact outcome 'yes' counts as a subscription; a pending outcome does not.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.features import ECONOMIC_FEATURES, CATEGORICAL_FEATURES
from callyield.functions.campaign import NO, YES, is_labelled, is_subscribed
from callyield.functions.reasons import SIGNALS, signal
from callyield.functions.values import finite_or_null, percent, stable_mean
from callyield.operators import rates
from callyield.operators.distributions import exact_quantiles, sketch_accuracy
from callyield.operators.frames import melt
from callyield.operators.ranking import with_rank
from callyield.plans.inputs import read_contacts

DIMENSIONS = (*CATEGORICAL_FEATURES, "age_group")
CHART_DIMENSIONS = ("job", "housing", "age_group")

# Analyst-defined bands for each feature. They need not cover all values.
CUSTOM_BANDS = {
    "age": {
        "young": "age >= 0 AND age < 25",
        "middle": "age >= 35 AND age < 55",
        "elderly": "age >= 65 AND age < 100",
    },
    "euribor3m": {"low": "euribor3m BETWEEN 0.6 AND 1.5", "high": "euribor3m >= 4.8"},
    "emp_var_rate": {"negative": "emp_var_rate < 0", "other": "emp_var_rate >= 0"},
    "pdays": {"recent": "pdays < 30", "never": "pdays = 999"},
}

_CAMPAIGN_COLUMN_NAMES = {
    "rows": "contacts",
    "positives": "subscribed",
    "rank": "rate_rank",
}
_SKETCH_BITS = 14


def job_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank jobs by subscription rate and add each job's share of all subscriptions. Ties share a rank."""
    contacts = read_contacts(spark, data_dir)
    ranked = with_rank(
        rates.rates_by(contacts, ["job"], is_subscribed()),
        "rate_pct",
        "job",
        totals=["positives"],
    )
    columns = {
        "rank": F.col("rank").cast("int"),
        "share_of_yes_pct": percent("positives", "positives_total"),
    }
    return (
        ranked.withColumns(columns)
        .drop("positives_total")
        .withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)
    )


def manager_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all relationship managers by subscription rate, with an exact count of distinct customers contacted."""
    customer_count = F.count_distinct("customer_id").alias("customers")
    manager_rates = rates.rates_by(
        read_contacts(spark, data_dir), ["manager_id"], is_subscribed(), customer_count
    )
    return with_rank(manager_rates, "rate_pct", "manager_id").withColumnsRenamed(
        _CAMPAIGN_COLUMN_NAMES
    )


def rates_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription rate of every segment in every dimension, and its ``lift`` over the overall rate."""
    contacts = read_contacts(spark, data_dir)
    overall_rate = contacts.select(
        percent(F.count_if(is_subscribed()), F.count("*"))
    ).scalar()
    segments = rates.rates_by_dimension(contacts, DIMENSIONS, is_subscribed())
    return segments.withColumn(
        "lift", F.try_divide("rate_pct", overall_rate)
    ).withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)


def best_and_worst_segments(
    spark: SparkSession, data_dir: str, min_contacts: int = 30
) -> DataFrame:
    """Return each dimension's highest- and lowest-rate segments, among those that meet ``min_contacts``."""
    segments = rates.rates_by_dimension(
        read_contacts(spark, data_dir), DIMENSIONS, is_subscribed()
    )
    return rates.extreme_segments(segments, min_contacts)


def outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of 'no', 'yes' and other outcomes within each job, housing-loan status and age group."""
    shares = rates.outcome_shares(
        read_contacts(spark, data_dir), CHART_DIMENSIONS, "y", [NO, YES]
    )
    return shares.withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)


def rate_by_custom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription rates for the analyst-defined bands of age, interest rate, employment trend and recency."""
    conditions = {
        f"{feature}:{band}": F.expr(condition) & finite_or_null(feature).isNotNull()
        for feature, bands in CUSTOM_BANDS.items()
        for band, condition in bands.items()
    }
    band_rates = rates.rates_by_condition(
        read_contacts(spark, data_dir), conditions, is_subscribed()
    )
    key_exprs = [
        "split_part(condition, ':', 1) AS feature",
        "split_part(condition, ':', 2) AS band",
    ]
    return band_rates.selectExpr(
        *key_exprs, "rows", "positives", "rate_pct"
    ).withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)


def factor_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each explanation rule by comparing the subscription rates of matching and non-matching contacts."""
    factor_rates = rates.rates_by_condition(
        read_contacts(spark, data_dir),
        {name: signal(name) for name in SIGNALS},
        is_subscribed(),
    )
    return factor_rates.drop("positives").withColumnsRenamed(
        {**_CAMPAIGN_COLUMN_NAMES, "condition": "factor"}
    )


def segment_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of subscription rates over age group, job and housing-loan status; null means 'all'."""
    cube = rates.rate_cube(
        read_contacts(spark, data_dir), ["age_group", "job", "housing"], is_subscribed()
    )
    return cube.withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)


def monthly_rate_and_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription rate and mean economic indicators of each calendar month's calls."""
    contacts = read_contacts(spark, data_dir).withColumn(
        "month_start", F.trunc(F.to_date("contact_ts"), "month")
    )
    indicators = [
        stable_mean(finite_or_null(name)).alias(name) for name in ECONOMIC_FEATURES
    ]
    monthly_rates = rates.rates_by(
        contacts, ["month_start"], is_subscribed(), *indicators
    ).withColumnsRenamed(_CAMPAIGN_COLUMN_NAMES)
    return monthly_rates.select(
        "month_start", "contacts", "subscribed", "rate_pct", *ECONOMIC_FEATURES
    )


def long_call_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscription rates of long and short calls per job, split at the median duration of all 'yes' calls."""
    with_duration = read_contacts(spark, data_dir).dropna(subset="duration")
    median = exact_quantiles(
        with_duration.where(is_subscribed()), "duration", [], {"median": 0.5}
    ).first()["median"]
    calls = with_duration.withColumn("threshold", F.lit(median).cast("double")).dropna(
        subset=["job", "threshold"]
    )
    aggs = []
    for name, condition in {
        "long": F.expr("duration > threshold"),
        "short": F.expr("duration <= threshold"),
    }.items():
        aggs.append(F.count_if(condition).alias(f"{name}_calls"))
        aggs.append(
            percent(
                F.count_if(condition & is_subscribed()), F.count_if(condition)
            ).alias(f"{name}_rate_pct")
        )
    return calls.groupBy("job", "threshold").agg(*aggs)


def duration_medians_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median durations of 'yes' and 'no' calls, and their ratio, for every relationship manager."""
    contacts = read_contacts(spark, data_dir).dropna(subset="manager_id")
    managers = contacts.select("manager_id").distinct()
    medians = median_durations(contacts, ["manager_id"])
    return managers.join(medians, "manager_id", "left").fillna(
        0, ["calls_yes", "calls_no"]
    )


def approx_duration_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median durations of 'yes' and 'no' calls per job, using a quantile sketch to avoid a sort."""
    calls = (
        read_contacts(spark, data_dir)
        .where(is_labelled())
        .dropna(subset=["job", "duration"])
    )
    median = F.percentile_approx("duration", 0.5, sketch_accuracy(rank_error)).cast(
        "double"
    )
    return calls.groupBy("job", "y").agg(
        F.count("*").alias("calls"), median.alias("median_duration")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contacted customers and subscribers, overall, per job and per month, to within about 1%.

    Theta sketches are exact for small groups and, unlike Spark's HLL sketches, give the same estimate regardless of
    row order, partitioning or duplicates.
    """
    contacts = read_contacts(spark, data_dir).dropna(subset="customer_id")
    contacts = contacts.withColumns(
        {
            "all": F.lit("all"),
            "subscriber_id": F.when(is_subscribed(), F.col("customer_id")),
        }
    )
    id_columns = {"customers": "customer_id", "subscribers": "subscriber_id"}
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(id_columns[name], _SKETCH_BITS)
        ).alias(name)
        for name in id_columns
    ]
    unpivoted = melt(
        contacts, ["all", "job", "month"], "dimension", keep=list(id_columns.values())
    ).dropna(subset="value")
    return unpivoted.groupBy("dimension", "value").agg(
        F.count("*").alias("contacts"), *estimates
    )


def median_durations(
    contacts: DataFrame, group_by: list[str], weight: str | None = None
) -> DataFrame:
    """Return the count and exact median duration of 'yes' and 'no' calls per group, and the medians' ``ratio``."""
    medians = exact_quantiles(
        contacts.where(is_labelled()),
        "duration",
        [*group_by, "y"],
        {"median": 0.5},
        weight,
    )
    aggs = [
        F.max(F.when(F.col("y") == outcome, F.col(source_column))).alias(
            f"{name}_{outcome}"
        )
        for name, source_column in {"calls": "n", "median": "median"}.items()
        for outcome in (YES, NO)
    ]
    return (
        medians.groupBy(*group_by)
        .agg(*aggs)
        .withColumn("ratio", F.try_divide("median_yes", "median_no"))
    )
