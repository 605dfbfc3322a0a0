"""Validation of scoring requests, whose JSON bodies must contain all 20 features with the correct types."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callyield.features import FEATURE_TYPES, FEATURES, export_name
from callyield.operators.frames import with_pushdown_barrier
from callyield.sources.request_bodies import validate_body
from callyield.sources.tables import FEATURE_SCHEMA

PREDICT, EXPLAIN = "/predict", "/explain"

REQUEST_COLUMNS = ("request_id", "endpoint", "received_at")


def filter_by_endpoint(request_log: DataFrame, *endpoints: str) -> DataFrame:
    """Filter a batch or streaming request log to the given endpoints."""
    return request_log.where(F.col("endpoint").isin(*endpoints)).select(
        *REQUEST_COLUMNS, "body"
    )


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into the 20 typed feature columns, an ``errors`` array and a ``valid`` flag.

    A body that is not a single strict JSON object gets only the error 'body:malformed'. Otherwise errors are reported
    as '<feature>:missing' or '<feature>:type', in feature order. The raw body is retained only for invalid requests.
    """
    fields = [
        (name, data_type, _feature_aliases(name))
        for name, data_type in FEATURE_TYPES.items()
    ]
    schema = StructType.fromDDL(f"{FEATURE_SCHEMA}, errors array<string>")
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def check_request(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [validate_body(body, fields) for body in bodies.to_pylist()], arrow_type
        )

    validated_df = with_pushdown_barrier(
        requests, _checked=check_request(F.make_valid_utf8("body"))
    )
    return validated_df.select(*REQUEST_COLUMNS, "body", "_checked.*").selectExpr(
        *REQUEST_COLUMNS,
        *FEATURES,
        "errors",
        "size(errors) = 0 AS valid",
        "if(size(errors) > 0, body, NULL) AS body",
    )


def select_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests with their typed feature columns."""
    return validated_df.where("valid").select(*REQUEST_COLUMNS, *FEATURES)


def select_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their validation errors and raw body."""
    return validated_df.where("NOT valid").select(*REQUEST_COLUMNS, "errors", "body")


def _feature_aliases(feature: str) -> tuple[str, ...]:
    """Return a feature's accepted JSON keys in order of precedence. Underscores are accepted in place of dots."""
    key = export_name(feature)
    return (key, feature) if "." in key else (key,)
