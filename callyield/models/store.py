"""Save and load models.

A model folder contains ``model_trees``, ``model_terms`` or both. Optional tables are ``model_features``,
``model_threshold`` (decision threshold), ``model_codes`` (the baseline's high-cardinality category codes) and
``split`` (the train/test split used for training).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callyield.features import FEATURES
from callyield.functions.decisions import THRESHOLD
from callyield.models.logistic import LogisticModel
from callyield.models.trees import TreeModel
from callyield.operators.frames import create_empty_df, create_local_df
from callyield.sources.outputs import OutputFolder
from callyield.sources.tables import has_table, read_table


def save_features(folder: OutputFolder, features: Sequence[str]) -> None:
    """Save the ordered list of model features."""
    features_df = create_local_df(
        folder.spark, enumerate(features, 1), "position int, feature string"
    )
    folder.publish_small("model_features", features_df)


def save_model(folder: OutputFolder, model: TreeModel | LogisticModel) -> None:
    """Save a tree or logistic model. Models in the same folder share one feature list."""
    if isinstance(model, LogisticModel):
        if model.codes is not None:
            folder.publish("model_codes", model.codes)
        folder.publish_small("model_terms", model.to_table(folder.spark))
        return
    if model.threshold != THRESHOLD or folder.has("model_threshold"):
        save_threshold(folder, model.threshold)
    folder.publish_small("model_trees", model.to_table(folder.spark))


def save_threshold(folder: OutputFolder, threshold: float) -> None:
    """Save the tree model's decision threshold, the minimum probability for a positive prediction."""
    folder.publish_small(
        "model_threshold",
        create_local_df(folder.spark, [(threshold,)], "threshold double"),
    )


def save_split(folder: OutputFolder, examples_df: DataFrame) -> None:
    """Save the train/test split of contacts used for the folder's models."""
    folder.publish("split", examples_df.select("contact_id", "label", "split"))


def copy_trees(
    source: OutputFolder, target: OutputFolder, threshold: float | None = None
) -> None:
    """Copy the tree model, its features and its split to another folder, optionally overriding the threshold."""
    model = load_trees(source.spark, source.location, threshold)
    if source.has("split") or target.has("split"):
        empty_split_df = create_empty_df(
            source.spark, "contact_id bigint, label int, split string"
        )
        save_split(
            target, source.read("split") if source.has("split") else empty_split_df
        )
    save_features(target, model.features)
    save_model(target, model)


def saved_models(spark: SparkSession, model_dir: str) -> list[str]:
    """List the saved model types ('logistic', 'trees'). Raise ``FileNotFoundError`` if there are none."""
    tables = {"logistic": "model_terms", "trees": "model_trees"}
    if not (
        names := [name for name in tables if has_table(spark, model_dir, tables[name])]
    ):
        raise FileNotFoundError(f"no saved model in {model_dir}")
    return names


def load_features(spark: SparkSession, model_dir: str) -> Sequence[str]:
    """Load the saved feature list, defaulting to all 20 features if none was saved."""
    folder = OutputFolder(spark, model_dir)
    if not folder.has("model_features"):
        return FEATURES
    return [row.feature for row in sorted(folder.read("model_features").collect())]


def load_trees(
    spark: SparkSession, model_dir: str, threshold: float | None = None
) -> TreeModel:
    """Load the tree model. ``threshold`` defaults to the saved threshold, or 0.5 if none was saved."""
    if threshold is None:
        folder = OutputFolder(spark, model_dir)
        threshold = (
            folder.read("model_threshold").first().threshold
            if folder.has("model_threshold")
            else THRESHOLD
        )
    return TreeModel.from_table(
        read_table(spark, model_dir, "model_trees"),
        load_features(spark, model_dir),
        threshold,
    )


def load_logistic(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load the baseline logistic regression model."""
    folder = OutputFolder(spark, model_dir)
    codes_df = folder.read("model_codes") if folder.has("model_codes") else None
    return LogisticModel.from_table(
        read_table(spark, model_dir, "model_terms"),
        load_features(spark, model_dir),
        codes_df,
    )
