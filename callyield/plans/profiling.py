"""Column-level profiling of the contacts and prospects tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.features import (
    FEATURES,
    FIXED_OPTIONS,
    INPUT_RANGES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)
from callyield.functions.campaign import NO, YES, is_subscribed
from callyield.functions.values import clip, percent
from callyield.operators import distributions, profile
from callyield.operators.frames import model_inputs, reindex, create_local_df
from callyield.plans.inputs import read_contacts, read_examples
from callyield.sources.tables import read_table

CONTENT_COLUMNS = (*FEATURES, "y")
UNKNOWN = "unknown"
AGE_BINS = 30
DURATION_BINS = 40
LONGEST_SHOWN_CALL = 1500


def preview_contacts(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first ``size`` contacts by id, with their values unmodified.

    Only the id column is scanned in full; predicate pushdown on the id lets Parquet skip most of the remaining data.
    """
    contacts_df = read_table(spark, data_dir, "contacts")
    max_id = (
        contacts_df.select("contact_id")
        .orderBy("contact_id")
        .limit(size)
        .agg(F.max("contact_id"))
        .first()[0]
    )
    preview_df = contacts_df.where(F.col("contact_id") <= max_id)
    return (
        preview_df.select("contact_id", *CONTENT_COLUMNS)
        .orderBy("contact_id")
        .limit(size)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, missing count, 'unknown' count and exact distinct count."""
    profile_df = profile.profile_columns(
        read_contacts(spark, data_dir), CONTENT_COLUMNS, placeholder=UNKNOWN
    )
    return profile_df.withColumnRenamed("placeholders", "unknown_count")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and shares for the target and each categorical feature, most frequent first."""
    counts_df = profile.count_values(
        read_contacts(spark, data_dir), ["y", *CATEGORICAL_FEATURES]
    )
    return counts_df.withColumnRenamed("count", "contacts")


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each categorical feature, for use as dropdown options."""
    values_df = profile.distinct_values(
        read_contacts(spark, data_dir), CATEGORICAL_FEATURES
    )
    return profile.collect_options(values_df, CATEGORICAL_FEATURES).withColumn(
        "option_count", F.size("options")
    )


def duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts whose features and target duplicate those of a contact with a lower id."""
    duplicates_df = profile.find_duplicate_rows(
        read_contacts(spark, data_dir), "contact_id", CONTENT_COLUMNS
    )
    return duplicates_df.withColumnRenamed("first_key", "first_contact_id")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric feature."""
    return distributions.summarise(read_contacts(spark, data_dir), NUMERIC_FEATURES)


def approx_numeric_summary(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute each numeric feature's count, min, max and approximate quartiles, using a sketch to avoid a sort."""
    return distributions.approx_summary(
        read_contacts(spark, data_dir), NUMERIC_FEATURES, rank_error
    )


def age_histogram(
    spark: SparkSession, data_dir: str, bins: int = AGE_BINS
) -> DataFrame:
    """Compute equal-width age histograms for subscribers and non-subscribers, each over its own range."""
    counts_df = distributions.histogram(
        read_contacts(spark, data_dir), F.col("age"), "y", [YES, NO], bins
    )
    return counts_df.withColumnRenamed("rows", "contacts")


def duration_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = DURATION_BINS,
    longest: int = LONGEST_SHOWN_CALL,
) -> DataFrame:
    """Compute equal-width call duration histograms by outcome, clipping outliers so they do not stretch the bins."""
    counts_df = distributions.histogram(
        read_contacts(spark, data_dir),
        clip("duration", 0, longest),
        "y",
        [YES, NO],
        bins,
    )
    return counts_df.withColumnRenamed("rows", "contacts")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the binary target ``y_bin``."""
    contacts_df = read_contacts(spark, data_dir).withColumn(
        "y_bin", is_subscribed().cast("int")
    )
    return distributions.correlations(contacts_df, [*NUMERIC_FEATURES, "y_bin"])


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the prospects with values outside the ranges and options that the dashboard accepts.

    A categorical feature without fixed options accepts any value present in the contacts table.
    """
    prospects_df = read_table(spark, data_dir, "prospects")
    fixed_values = [
        (name, value) for name, values in FIXED_OPTIONS.items() for value in values
    ]
    dynamic_features = [
        name for name in CATEGORICAL_FEATURES if name not in FIXED_OPTIONS
    ]
    observed_df = profile.distinct_values(
        read_contacts(spark, data_dir), dynamic_features
    )
    allowed_df = observed_df.union(
        create_local_df(spark, fixed_values, observed_df.schema)
    )
    category_checks_df = profile.check_allowed_values(
        prospects_df, "prospect_id", CATEGORICAL_FEATURES, allowed_df
    )
    range_checks_df = profile.check_ranges(prospects_df, "prospect_id", INPUT_RANGES)
    report_df = reindex(
        category_checks_df.union(range_checks_df),
        "feature",
        FEATURES,
        ["checked", "missing", "violations"],
    )
    return report_df.drop("position").withColumnRenamed(
        "first_key", "first_prospect_id"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prospect categories that are absent from the labelled contacts and therefore unseen in training."""
    prospects_df = read_table(spark, data_dir, "prospects")
    features_df = prospects_df.select(
        "prospect_id", *model_inputs(prospects_df, CATEGORICAL_FEATURES)
    )
    known_values_df = profile.distinct_values(
        read_examples(spark, data_dir), CATEGORICAL_FEATURES
    )
    return profile.find_unknown_values(
        features_df, "prospect_id", CATEGORICAL_FEATURES, known_values_df
    ).select(
        "feature",
        "value",
        F.col("count").alias("prospects"),
        percent("count", prospects_df.select(F.count("*")).scalar()).alias("share_pct"),
        F.col("first_key").alias("first_prospect_id"),
    )
