"""Batch processing of the scoring service's request log. Requests logged more than once are deduplicated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions import reasons
from callyield.functions.decisions import score_columns, is_predicted_positive
from callyield.functions.times import interval_seconds
from callyield.models.store import load_trees
from callyield.models.trees import TreeModel
from callyield.operators.joins import salted_join
from callyield.operators.ranking import first_per_group
from callyield.scratch import cached, materialize
from callyield.sources.incremental import KeyedTable
from callyield.sources.outputs import OutputFolder
from callyield.sources.replies import REPLY_TIMEOUT_SECONDS, parse_replies
from callyield.sources.requests import (
    EXPLAIN,
    PREDICT,
    select_valid_requests,
    validate_bodies,
    select_rejected_requests,
    filter_by_endpoint,
)
from callyield.sources.tables import read_table
from callyield.sources.text_model import Reply, get_configured_text_model, with_replies

ANSWERED, UNPROCESSABLE = 200, 422
TEXT_COLUMNS = ("explanation", "recommendation")


def predictions(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Return the prediction, probability, confidence and up to three top factors for each valid request."""
    prediction = is_predicted_positive("probability", model.threshold).alias(
        "will_subscribe"
    )
    factors = reasons.top_factors(threshold=model.threshold)
    return model.score(requests).select(
        "request_id", "received_at", prediction, *score_columns(), factors
    )


def build_rule_explanations(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Build the text model ``prompt`` and the rule-based fallback texts (``rules``) for each valid request."""
    with_factors = model.score(requests).select(
        "*", reasons.top_factors(threshold=model.threshold)
    )
    rules = F.struct(*reasons.explanation_columns(threshold=model.threshold)).alias(
        "rules"
    )
    return with_factors.select(
        "request_id", "received_at", rules, reasons.build_prompt()
    )


def usable_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate and parse replies, keeping those with usable text."""
    return (
        parse_replies(replies.distinct())
        .where("usable")
        .select("request_id", "reply_id", "replied_at", *TEXT_COLUMNS)
    )


def timely_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the lowest-id reply within the timeout, if any, per request. Expects materialized, usable replies."""
    matched = salted_join(
        replies,
        requests.select("request_id", "received_at"),
        "request_id",
        spread_by="reply_id",
    )
    within_timeout = matched.where(
        F.expr("replied_at - received_at").between(
            interval_seconds(0), interval_seconds(REPLY_TIMEOUT_SECONDS)
        )
    )
    return first_per_group(
        within_timeout.select("request_id", "reply_id", *TEXT_COLUMNS),
        ["request_id"],
        ["reply_id"],
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid scoring requests into a typed DataFrame with the model's 20 features in order."""
    return select_valid_requests(
        _read_validated_requests(spark, data_dir, PREDICT, EXPLAIN)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation errors per scoring request, and write valid and rejected requests to separate tables."""
    validated = _read_validated_requests(spark, data_dir, PREDICT, EXPLAIN)
    tables = _route_requests(
        validated, output_dir, "valid_requests", lambda requests: requests
    )
    valid = tables["valid_requests"].selectExpr(
        "request_id", "true AS valid", "array() AS errors"
    )
    return valid.union(
        tables["rejected_requests"].selectExpr("request_id", "false", "errors")
    )


def serve_predict_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Respond to each prediction request with a score and top factors, or with status 422 if its body is invalid."""
    model = load_trees(spark, model_dir or data_dir, threshold)
    validated = _read_validated_requests(spark, data_dir, PREDICT)
    tables = _route_requests(
        validated,
        output_dir,
        "responses",
        lambda requests: predictions(requests, model),
    )
    rejected = tables["rejected_requests"].select(
        "request_id", F.lit(UNPROCESSABLE).alias("status")
    )
    responses = (
        tables["responses"].drop("received_at").withColumn("status", F.lit(ANSWERED))
    )
    return rejected.unionByName(responses, allowMissingColumns=True)


def serve_explain_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Respond to explanation requests with logged text model replies, falling back to rules if none came in time."""
    model = load_trees(spark, model_dir or data_dir, threshold)
    replies = materialize(
        usable_replies(read_table(spark, data_dir, "explain_replies"))
    )

    def build_responses(requests: DataFrame) -> DataFrame:
        matched_replies = timely_replies(requests, replies)
        return _coalesce_explanations(
            build_rule_explanations(requests, model).join(
                matched_replies, "request_id", "left"
            )
        )

    tables = _route_requests(
        _read_validated_requests(spark, data_dir, EXPLAIN),
        output_dir,
        "responses",
        build_responses,
    )
    rejected = tables["rejected_requests"].selectExpr(
        "request_id", "'rejected' AS source"
    )
    return tables["responses"].unionByName(rejected, allowMissingColumns=True)


def explanation_prompts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the prompt that asks a text model to explain the score of each valid explanation request."""
    requests = select_valid_requests(_read_validated_requests(spark, data_dir, EXPLAIN))
    return build_rule_explanations(
        requests, load_trees(spark, model_dir or data_dir)
    ).select("request_id", "prompt")


def parse_explanation_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text model's raw replies, extracting the explanation and recommendation from usable ones."""
    replies = (
        read_table(spark, data_dir, "explain_replies").drop("replied_at").distinct()
    )
    return parse_replies(replies).select(
        "reply_id", "request_id", "usable", *TEXT_COLUMNS
    )


def text_model_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_calls: int = 64,
    retry_failed: bool = False,
    *,
    ask: Callable[[str], Reply] | None = None,
) -> DataFrame:
    """Call an external text model for each valid request and upsert its explanation or the rule-based fallback.

    Uses the ``ask`` client or the service in the session config; with neither, all explanations are rule-based.
    ``max_calls`` limits concurrent calls across the cluster. ``failure`` records the reason for a fallback.
    A rerun sends only requests with no stored explanation and, with ``retry_failed``, those that previously failed.
    """
    schema = "request_id bigint, source string, explanation string, recommendation string, failure string"
    explanations = KeyedTable(
        OutputFolder(spark, output_dir), "explanations", schema, ["request_id"]
    )
    completed = (
        explanations.read().where("failure IS NULL")
        if retry_failed
        else explanations.read()
    )
    requests = filter_by_endpoint(
        read_table(spark, data_dir, "score_requests"), EXPLAIN
    ).distinct()
    pending = select_valid_requests(
        validate_bodies(requests.join(completed, "request_id", "left_anti"))
    )
    prompts = build_rule_explanations(pending, load_trees(spark, model_dir or data_dir))
    ask = ask or get_configured_text_model(spark)
    failure = (
        F.when(F.isnull("http_status"), "no_reply" if ask else "no_service")
        .when(
            ~F.col("http_status").between(200, 299),
            F.format_string("http_%d", "http_status"),
        )
        .when(~F.col("usable"), "unusable_reply")
    )
    explanations.merge(
        _coalesce_explanations(
            parse_replies(with_replies(prompts, ask, max_calls)),
            failure.alias("failure"),
        )
    )
    return explanations.read()


def _read_validated_requests(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> DataFrame:
    return validate_bodies(
        filter_by_endpoint(
            read_table(spark, data_dir, "score_requests"), *endpoints
        ).distinct()
    )


def _route_requests(
    validated: DataFrame,
    output_dir: str | None,
    name: str,
    handler: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Publish responses to valid requests under ``name`` and rejected requests as received, parsing each body once."""
    with cached(validated):
        return OutputFolder(validated.sparkSession, output_dir).publish_all(
            **{name: lambda: handler(select_valid_requests(validated))},
            rejected_requests=lambda: select_rejected_requests(validated),
        )


def _coalesce_explanations(
    explanations: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select the reply's text columns, falling back to those in ``rules`` where they are null."""
    source = F.when(F.isnull("explanation"), "rules").otherwise("reply").alias("source")
    text_columns = [
        F.coalesce(name, f"rules.{name}").alias(name) for name in TEXT_COLUMNS
    ]
    return explanations.select("request_id", source, *text_columns, *extra_columns)
