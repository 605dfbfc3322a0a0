"""Input table readers shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.features import FEATURES
from callyield.functions.campaign import age_group, is_labelled, label
from callyield.models.trees import TreeModel
from callyield.operators.frames import model_inputs
from callyield.sources.tables import read_table


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all contacts and add ``age_group``."""
    return read_table(spark, data_dir, "contacts").select("*", age_group())


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled contacts as model input: ``contact_id``, the features and ``label``."""
    labelled_df = read_table(spark, data_dir, "contacts").where(is_labelled())
    return labelled_df.select(
        "contact_id", *model_inputs(labelled_df, FEATURES), label()
    )


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep scores with a probability in [0, 1]. Accepts a batch or streaming DataFrame."""
    return scores_df.where(F.col("probability").between(0.0, 1.0))


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *contact_columns: Column | str
) -> DataFrame:
    """Join valid, deduplicated scores to labelled contacts, adding ``label`` and the given contact columns."""
    scores_df = filter_valid_scores(
        read_table(spark, data_dir, "model_scores")
    ).distinct()
    labels_df = (
        read_contacts(spark, data_dir)
        .where(is_labelled())
        .select("contact_id", label(), *contact_columns)
    )
    return scores_df.join(labels_df, "contact_id")


def read_scored_prospects(
    spark: SparkSession, data_dir: str, model: TreeModel
) -> DataFrame:
    """Read all prospects and add the tree model's unrounded ``probability``."""
    return model.score(read_table(spark, data_dir, "prospects"))
