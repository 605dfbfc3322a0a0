"""Process incoming scoring requests exactly once, even if they are logged late or more than once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.times import truncate_to_hour
from callyield.models.store import load_trees
from callyield.plans.serving import (
    predictions,
    build_rule_explanations,
    timely_replies,
    usable_replies,
)
from callyield.scratch import cached
from callyield.session import run_concurrently
from callyield.sources.incremental import AppendOnlyTable, KeyedTable
from callyield.sources.outputs import OutputFolder
from callyield.sources.request_bodies import MALFORMED
from callyield.sources.requests import (
    EXPLAIN,
    PREDICT,
    select_valid_requests,
    validate_bodies,
    select_rejected_requests,
    filter_by_endpoint,
)
from callyield.sources.tables import FEATURE_SCHEMA
from callyield.streaming.runner import JoinSide, read_stream, run, run_join

_KEY = ["request_id"]
_REQUEST_SCHEMA = "request_id bigint, endpoint string, received_at timestamp_ntz"
_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, will_subscribe boolean, probability double, confidence double, "
    "top_factors array<string>"
)
_HOURLY_SCHEMA = "hour_start timestamp_ntz, endpoint string, requests bigint, accepted bigint, malformed bigint, invalid bigint"
_ANSWER_SCHEMA = "request_id bigint, reply_id bigint, source string, explanation string, recommendation string"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score incoming prediction requests into ``responses`` and write invalid ones to ``rejected_requests``."""
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir, threshold)
    responses = AppendOnlyTable(folder, "responses", _RESPONSE_SCHEMA, _KEY)
    router = _RequestRouter(
        folder, responses, lambda requests: predictions(requests, model)
    )
    run(
        filter_by_endpoint(read_stream(spark, data_dir, "score_requests"), PREDICT),
        folder,
        router.route,
    )
    return responses.read()


def stream_request_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid requests to a typed table, quarantine the rest, and maintain hourly counts of both per endpoint."""
    folder = OutputFolder(spark, output_dir)
    keys = ["hour_start", "endpoint"]
    valid_table = AppendOnlyTable(
        folder, "valid_requests", f"{_REQUEST_SCHEMA}, {FEATURE_SCHEMA}", _KEY
    )
    router = _RequestRouter(folder, valid_table, lambda requests: requests)
    hourly_counts = KeyedTable(folder, "hourly_counts", _HOURLY_SCHEMA, keys)
    is_malformed = F.array_contains("errors", MALFORMED)
    conditions = {
        "requests": F.lit(True),
        "accepted": F.isnull("errors"),
        "malformed": is_malformed,
        "invalid": ~is_malformed,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = router.route(batch_df, batch_id)
        new_df = valid_df.unionByName(rejected_df, allowMissingColumns=True).withColumn(
            "hour_start", truncate_to_hour("received_at")
        )
        counts = new_df.groupBy(*keys).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        hourly_counts.add(counts, batch_id)

    run(
        filter_by_endpoint(
            read_stream(spark, data_dir, "score_requests"), PREDICT, EXPLAIN
        ),
        folder,
        write_batch,
    )
    return hourly_counts.read()


def stream_explain_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain one explanation per request, using the rule-based fallback until an on-time reply is available."""
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir)
    requests = filter_by_endpoint(
        read_stream(spark, data_dir, "score_requests"), EXPLAIN
    )
    replies = read_stream(spark, data_dir, "explain_replies")
    answers = KeyedTable(
        folder, "answers", _ANSWER_SCHEMA, _KEY, [F.asc_nulls_last("reply_id")]
    )

    def with_rule_explanations(batch_df: DataFrame) -> DataFrame:
        return build_rule_explanations(
            select_valid_requests(validate_bodies(batch_df.distinct())), model
        ).drop("prompt")

    def write_batch(
        new_requests: DataFrame, on_time_replies: DataFrame, batch_id: int
    ) -> None:
        fallback_df = new_requests.selectExpr(
            "request_id", "bigint(NULL) AS reply_id", "'rules' AS source", "rules.*"
        )
        answers.merge(
            fallback_df.unionByName(
                on_time_replies.withColumn("source", F.lit("reply"))
            ),
            batch_id,
        )

    run_join(
        JoinSide("requests", requests, _KEY, with_rule_explanations),
        JoinSide("replies", replies, [*_KEY, "reply_id"], usable_replies),
        timely_replies,
        folder,
        write_batch,
    )
    return answers.read()


class _RequestRouter:
    """Routes valid requests through ``transform`` into ``output_table`` and invalid ones to ``rejected_requests``."""

    def __init__(
        self,
        folder: OutputFolder,
        output_table: AppendOnlyTable,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self.answers = output_table
        self.answer = transform
        self.refusals = AppendOnlyTable(
            folder,
            "rejected_requests",
            f"{_REQUEST_SCHEMA}, errors array<string>, body string",
            _KEY,
        )

    def route(self, batch_df: DataFrame, batch_id: int) -> list[DataFrame]:
        """Write a batch and return the rows added to the output table and to ``rejected_requests``."""
        with cached(validate_bodies(batch_df.distinct())) as validated_df:
            return run_concurrently(
                batch_df.sparkSession,
                lambda: self.answers.insert(
                    self.answer(
                        self.answers.unseen(select_valid_requests(validated_df))
                    ),
                    batch_id,
                ),
                lambda: self.refusals.append(
                    select_rejected_requests(validated_df), batch_id
                ),
            )
