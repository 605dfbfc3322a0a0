"""Tests for validating, scoring and explaining logged requests."""

import io
import json
import time
import urllib.error
import urllib.request

import pytest

from callyield.plans import serving
from callyield.sources.outputs import OutputFolder
from callyield.sources.text_model import (
    API_KEY_ENV_VAR,
    NAME_SETTING,
    URL_SETTING,
    TextModelClient,
    get_configured_text_model,
)
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.odd_rows import (
    START,
    make_request_body,
    make_completion_body,
    make_customer,
)
from tests.support.tables import read_table_rows, write_tables

ENDPOINTS = ("/predict", "/explain")
PROMPT = (
    "You are a senior relationship manager at a bank. A customer (age {age}, job: {job}, marital: {marital}) has been "
    "assessed by our AI model with a {percent}% likelihood to subscribe to a term deposit. Key factors: {factors}. "
    "Write a brief 2-sentence explanation for a junior RM and a one-line action recommendation. "
    "Format: EXPLANATION: <text> | RECOMMENDATION: <text>"
)


def test_parses_valid_requests_into_typed_rows(spark, data_dir):
    expected = [
        (
            row["request_id"],
            row["endpoint"],
            row["received_at"],
            *row["features"].values(),
        )
        for row in plain.read_valid_requests(data_dir, *ENDPOINTS)
    ]
    assert_rows(serving.parse_requests(spark, data_dir), expected)


def test_validation_reports_all_errors_and_stores_rejected_requests(
    spark, data_dir, tmp_path
):
    requests = plain.read_requests(data_dir, *ENDPOINTS)
    result_df = serving.validate_requests(spark, data_dir, tmp_path)
    assert_rows(
        result_df,
        [(row["request_id"], not row["errors"], row["errors"]) for row in requests],
    )
    rejected_df = (
        OutputFolder(spark, tmp_path)
        .read("rejected_requests")
        .select("request_id", "body")
    )
    assert_rows(
        rejected_df,
        [(row["request_id"], row["body"]) for row in requests if row["errors"]],
    )


def test_validation_ignores_extra_keys_of_any_size_and_uses_last_duplicate_key(
    spark, tmp_path
):
    # Synthetic edge-case JSON fragments to append to a valid request body.
    errors_by_fragment = {
        '"age": {"a": 1, "a": 2}': ["age:type"],
        f'"{"k" * 60_000}": 1': [],
        f'"extra": {"1" * 5_000}': [],
        f'"extra": {"[" * 1_100}{"]" * 1_100}': [],
        f'"extra": {"[" * 50_000}"]\\""{"]" * 50_000}': [],
        f'"extra": {"[" * 50_000}1 2{"]" * 50_000}': ["body:malformed"],
        f'"extra": {"[" * 50_000}': ["body:malformed"],
        '"job": "\\ud83d"': [],
    }
    requests = [
        {
            "request_id": request_id,
            "endpoint": "/predict",
            "received_at": START,
            "body": f"{make_request_body(make_customer())[:-1]}, {fragment}}}",
        }
        for request_id, fragment in enumerate(errors_by_fragment)
    ]
    result_df = serving.validate_requests(
        spark, write_tables(tmp_path, score_requests=requests)
    )
    assert_rows(result_df.drop("valid"), enumerate(errors_by_fragment.values()))


def test_predictions(spark, data_dir):
    expected = [
        (
            row["request_id"],
            *(
                (422, None, None, None, None)
                if row["errors"]
                else (200, *plain.prediction(row))
            ),
        )
        for row in plain.read_requests(data_dir, "/predict")
    ]
    assert_rows(serving.serve_predict_requests(spark, data_dir), expected)


def test_replies_are_parsed(spark, data_dir):
    replies = {
        row["reply_id"]: row for row in read_table_rows(data_dir, "explain_replies")
    }
    texts = {reply_id: plain.reply_texts(row) for reply_id, row in replies.items()}
    expected = [
        (
            reply_id,
            row["request_id"],
            bool(texts[reply_id]),
            *(texts[reply_id] or (None, None)),
        )
        for reply_id, row in replies.items()
    ]
    assert_rows(serving.parse_explanation_replies(spark, data_dir), expected)


def test_explanations_use_first_reply_within_timeout_or_fall_back_to_rules(
    spark, data_dir
):
    expected = [
        (request_id, *response)
        for request_id, _, *response in plain.explanations(data_dir)
    ]
    invalid_ids = [
        row["request_id"]
        for row in plain.read_requests(data_dir, "/explain")
        if row["errors"]
    ]
    expected += [(request_id, "rejected", None, None) for request_id in invalid_ids]
    assert_rows(serving.serve_explain_requests(spark, data_dir), expected)


def test_prompts(spark, data_dir):
    expected = [
        (
            row["request_id"],
            PROMPT.format(
                percent=f"{100 * row['p']:.1f}",
                factors="; ".join(row["factors"]),
                **row["features"],
            ),
        )
        for row in plain.read_valid_requests(data_dir, "/explain")
    ]
    assert_rows(serving.explanation_prompts(spark, data_dir), expected)


def test_probability_at_threshold_predicts_yes_with_negative_factors(spark, tmp_path):
    neutral_customer = make_customer(job="student", contact="telephone", loan="yes")
    request = {
        "request_id": 1,
        "endpoint": "/explain",
        "received_at": START,
        "body": make_request_body(neutral_customer),
    }
    input_dir = write_tables(
        tmp_path, score_requests=[request], explain_replies=[], model_trees=[]
    )
    assert serving.serve_explain_requests(spark, input_dir).first().explanation == (
        "Customer likely to subscribe based on Short call duration limits engagement signal, "
        "No prior successful contact on record. Model confidence: 50.0%."
    )


def test_explanations_fall_back_to_rules_without_text_model(spark, data_dir):
    requests = plain.read_valid_requests(data_dir, "/explain")
    expected = [
        (row["request_id"], "rules", *plain.rule_texts(row), "no_service")
        for row in requests
    ]
    assert_rows(serving.text_model_explanations(spark, data_dir), expected)


def test_text_model_is_called_once_per_request(spark, odd_dir, tmp_path):
    # The fake service logs every call and responds only for students.
    call_log = tmp_path / "calls"
    reply = make_completion_body("EXPLANATION: Young. | RECOMMENDATION: Call.")

    def fake_service(prompt):
        with call_log.open("a") as log_file:
            log_file.write(".")
        return (200, reply) if "job: student" in prompt else (None, None)

    expected = [
        (
            (row["request_id"], "reply", "Young.", "Call.", None)
            if row["features"]["job"] == "student"
            else (row["request_id"], "rules", *plain.rule_texts(row), "no_reply")
        )
        for row in plain.read_valid_requests(odd_dir, "/explain")
    ]
    for _ in range(2):
        assert_rows(
            serving.text_model_explanations(
                spark, odd_dir, tmp_path / "out", ask=fake_service
            ),
            expected,
        )
        assert len(call_log.read_text()) == len(expected)


def test_rate_limited_calls_are_recorded_and_retried_within_concurrency_limit(
    spark, odd_dir, tmp_path
):
    # The first fake service returns HTTP 429 for students; the second logs the start and end of each call.
    call_log = tmp_path / "calls"
    reply = make_completion_body("Fine.")

    def rate_limited_service(prompt):
        return (429, None) if "job: student" in prompt else (200, reply)

    def slow_service(prompt):
        with call_log.open("ab", buffering=0) as log_file:
            log_file.write(b"(")
            time.sleep(0.05)
            log_file.write(b")")
        return 200, reply

    student_count = sum(
        row["features"]["job"] == "student"
        for row in plain.read_valid_requests(odd_dir, "/explain")
    )
    first_run_df = serving.text_model_explanations(
        spark, odd_dir, tmp_path / "out", ask=rate_limited_service
    )
    assert (
        first_run_df.where("source = 'rules' AND failure = 'http_429'").count()
        == student_count
        > 3
    )
    options = {"max_calls": 3, "retry_failed": True, "ask": slow_service}
    retry_df = serving.text_model_explanations(
        spark, odd_dir, tmp_path / "out", **options
    )
    assert (
        retry_df.where("source = 'reply' AND failure IS NULL").count()
        == first_run_df.count()
    )
    events = call_log.read_text()
    assert (
        len(events) == 2 * student_count
        and max(2 * events[:end].count("(") - end for end in range(len(events))) <= 3
    )


class FakeResponse(io.BytesIO):
    status = 200


def test_configured_client_sends_prompt_and_api_key(spark, configure, monkeypatch):
    # The URL and API key are placeholders; no network request is made.
    configure(URL_SETTING, "https://text-model.invalid/chat")
    configure(NAME_SETTING, "small")
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-key")
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request, timeout))
        return FakeResponse(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)

    assert get_configured_text_model(spark)("Why?") == (200, "{}")
    [(request, timeout)] = sent_requests
    assert timeout == 15
    assert request.get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(request.data)["messages"] == [{"role": "user", "content": "Why?"}]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (TimeoutError(), None),
        (urllib.error.HTTPError("", 429, "busy", None, None), 429),
    ],
)
def test_failed_call_returns_no_body(monkeypatch, failure, status):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert TextModelClient("https://text-model.invalid", "small")("Why?") == (
        status,
        None,
    )


def test_discards_reply_completed_after_timeout(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: FakeResponse(b"{}")
    )
    assert TextModelClient("https://text-model.invalid", "small", limit_seconds=-1)(
        "Why?"
    ) == (None, None)
