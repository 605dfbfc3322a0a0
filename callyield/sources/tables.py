"""Input table readers and their explicit schemas. Schemas are never inferred from the data."""

from pyspark.sql import DataFrame, SparkSession

from callyield.features import FEATURE_TYPES
from callyield.sources.outputs import OutputFolder, glob_paths

FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)

SCHEMAS = {
    "contacts": (
        "contact_id bigint, customer_id bigint, manager_id bigint, contact_ts timestamp_ntz, "
        f"loaded_at timestamp_ntz, {FEATURE_SCHEMA}, y string"
    ),
    "contact_lines": "file_id bigint, line_no int, received_at timestamp_ntz, raw_line string",
    "prospects": (
        f"prospect_id bigint, customer_id bigint, manager_id bigint, listed_at timestamp_ntz, {FEATURE_SCHEMA}"
    ),
    "score_requests": "request_id bigint, manager_id bigint, endpoint string, received_at timestamp_ntz, body string",
    "explain_replies": "reply_id bigint, request_id bigint, replied_at timestamp_ntz, http_status int, body string",
    "model_scores": "contact_id bigint, model_name string, probability double",
    "model_trees": (
        "tree_id bigint, splits array<struct<feature: string, border: double, categories: array<string>>>, "
        "leaves array<double>"
    ),
    "model_terms": (
        "term_id bigint, feature string, categories array<string>, center double, spread double, weight double"
    ),
    "training_logs": (
        "run_id bigint, iter int, learn_logloss double, eval_auc double, eval_logloss double, "
        "passed_ms bigint, remaining_ms bigint"
    ),
    "scenarios": f"scenario_id bigint, title string, {FEATURE_SCHEMA}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet``, falling back to a job output table of that name in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        *_resolve_table_paths(spark, data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in either location that ``read_table`` checks."""
    return bool(glob_paths(spark, f"{data_dir}/{name}.parquet")) or OutputFolder(
        spark, data_dir
    ).has(name)


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table, omitting declared columns missing from its files, which ``read_table`` fills with nulls."""
    stored_columns = spark.read.parquet(
        *_resolve_table_paths(spark, data_dir, name)
    ).columns
    df = read_table(spark, data_dir, name)
    return df.select(*(column for column in df.columns if column in stored_columns))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``<name>.parquet`` as a streaming file source."""
    # A streaming source path cannot be a single file, but a glob pattern can match either a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    # Raise maxFileAge because by default Spark ignores files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def _resolve_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        glob_paths(spark, parquet_path)
        or OutputFolder(spark, data_dir).paths(name)
        or [parquet_path]
    )
