"""Unoptimized row-by-row reference implementations of the library's logic."""

import json
import math
import re

import numpy as np

from callyield.features import (
    FEATURE_TYPES,
    FEATURES,
    CATEGORICAL_FEATURES,
    export_name,
)
from callyield.functions import reasons
from tests.support.tables import read_table_rows

HEADER = (
    "age;job;marital;education;default;housing;loan;contact;month;day_of_week;duration;campaign;pdays;previous;"
    "poutcome;emp.var.rate;cons.price.idx;cons.conf.idx;euribor3m;nr.employed;y"
)
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
FIELD_TYPES = {**FEATURE_TYPES, "y": "string"}


def is_present(number):
    return number is not None and math.isfinite(number)


def auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def split_fields(text):
    """Split a line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in text:
        if char == ";" and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"':
            if state == "bare":
                return None
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields


def parse_line(raw_line):
    """Return a line's parse status ('blank' if it has no content) and its 21 values."""
    text = raw_line.removesuffix("\r")
    null_values = [None] * len(FIELD_TYPES)
    fields = split_fields(text)
    if not text.strip(" "):
        return "blank", null_values
    if fields is None or len(fields) != len(FIELD_TYPES):
        return "bad_quotes" if fields is None else "field_count", null_values
    values = []
    for field, dtype in zip(fields, FIELD_TYPES.values()):
        if field in NULL_TOKENS or dtype == "string":
            values.append(None if field in NULL_TOKENS else field)
        elif (dtype == "int" and "." in field) or _coerce_number(field, dtype) is None:
            return "bad_number", null_values
        else:
            values.append(_coerce_number(field, dtype))
    return "ok", values


def parse_line_by_header(header, raw_line):
    """Return a line's parse status and features, resolving columns by name from the file header."""
    columns = split_fields(header.removeprefix("\ufeff").removesuffix("\r")) or []
    positions = [
        [pos for pos, column in enumerate(columns) if column in aliases]
        for aliases in zip(FEATURES, HEADER.split(";"))
    ]
    status = parse_line(raw_line)[0]
    fields = split_fields(raw_line.removesuffix("\r"))
    if status != "blank" and any(len(matches) != 1 for matches in positions):
        return "bad_header", {}
    if status in ("blank", "bad_quotes") or len(fields) != len(columns):
        return status if status in ("blank", "bad_quotes") else "field_count", {}
    status, values = parse_line(
        "".join('"' + fields[pos].replace('"', '""') + '";' for [pos] in positions)
    )
    return status, dict(zip(FEATURES, values))


def read_data_lines(folder):
    """Return (row, status, values) for each deduplicated line, excluding headers."""
    lines = {
        (row["file_id"], row["line_no"]): row
        for row in read_table_rows(folder, "contact_lines")
    }
    return [
        (row, *parse_line(row["raw_line"]))
        for row in lines.values()
        if row["line_no"] > 1
    ]


def parse_body(text):
    """Parse a request body into its features and validation errors."""
    payload = _parse_json_object(text)
    if payload is None:
        return {}, ["body:malformed"]
    features, errors = {}, []
    for name, dtype in FEATURE_TYPES.items():
        keys = [
            key
            for key in (export_name(name), export_name(name).replace(".", "_"))
            if key in payload
        ]
        value = payload[keys[0]] if keys else None
        features[name] = (
            _coerce_number(value, dtype)
            if dtype != "string"
            else value if isinstance(value, str) else None
        )
        if features[name] is None:
            errors.append(f"{name}:type" if keys else f"{name}:missing")
    return features, errors


def read_requests(folder, *endpoints):
    """Return deduplicated requests to the endpoints with ``features``, ``errors`` and, if valid, ``p`` and ``factors``."""
    trees = read_table_rows(folder, "model_trees")
    rows = {
        row["request_id"]: row
        for row in read_table_rows(folder, "score_requests")
        if row["endpoint"] in endpoints
    }
    for row in rows.values():
        row["features"], row["errors"] = parse_body(row["body"])
        if not row["errors"]:
            row["p"] = tree_probability(trees, row["features"])
            row["factors"] = factors(row["features"], row["p"])
    return list(rows.values())


def read_valid_requests(folder, *endpoints):
    return [row for row in read_requests(folder, *endpoints) if not row["errors"]]


def prediction(request):
    p = request["p"]
    return p >= 0.5, round(p, 4), round(2 * abs(p - 0.5), 4), request["factors"]


def rule_texts(request):
    will_subscribe = request["p"] >= 0.5
    percent = f"{100 * request['p']:.1f}"
    verdict = "subscribe" if will_subscribe else "NOT subscribe"
    top_factors = ", ".join(request["factors"][:2])
    recommendation = (
        reasons.LIKELY_ADVICE if will_subscribe else reasons.UNLIKELY_ADVICE
    )
    return (
        reasons.EXPLANATION.format(
            verdict=verdict, factors=top_factors, percent=percent
        ),
        recommendation,
    )


def reply_texts(reply):
    """Return a reply's explanation and recommendation, or None if it is unsuccessful or malformed."""
    match reply["http_status"], _parse_json_object(reply["body"]):
        case int(status), {"choices": [{"message": {"content": str(text)}}, *_]} if (
            200 <= status <= 299
        ):
            sections = zip(
                [*text.split("|"), "Follow up within 48 hours."],
                ("EXPLANATION:", "RECOMMENDATION:"),
            )
            return tuple(
                section.replace(label, "").strip() for section, label in sections
            )
    return None


def explanations(folder):
    """Yield (request ID, selected reply ID, source, explanation, recommendation) for each valid /explain request."""
    replies = sorted(
        filter(reply_texts, read_table_rows(folder, "explain_replies")),
        key=lambda row: row["reply_id"],
    )
    for request in read_valid_requests(folder, "/explain"):
        replies_within_timeout = (
            (reply["reply_id"], "reply", *reply_texts(reply))
            for reply in replies
            if reply["request_id"] == request["request_id"]
            and 0
            <= (reply["replied_at"] - request["received_at"]).total_seconds()
            <= 15
        )
        yield request["request_id"], *next(
            replies_within_timeout, (None, "rules", *rule_texts(request))
        )


def tree_probability(trees, row):
    def evaluate_split(split):
        if not split or split["feature"] not in FEATURES:
            return False
        value = row[split["feature"]]
        if split["feature"] in CATEGORICAL_FEATURES:
            return ("nan" if value is None else value) in (split["categories"] or [])
        return (
            is_present(value)
            and is_present(split["border"])
            and value > split["border"]
        )

    leaf_values = [
        dict(enumerate(tree["leaves"])).get(
            sum(
                evaluate_split(split) << level
                for level, split in enumerate(tree["splits"])
            )
        )
        for tree in trees
    ]
    return 1 / (1 + math.exp(-sum(filter(is_present, leaf_values))))


def factors(row, probability):
    conditions = {
        "long_call": row["duration"] > 300,
        "previous_success": row["poutcome"] == "success",
        "cellular": row["contact"] == "cellular",
        "no_loans": row["housing"] == row["loan"] == "no",
        "favoured_job": row["job"] in {"retired", "management", "admin."},
        "low_emp_var": row["emp_var_rate"] < -1.5,
        "warm_lead": row["pdays"] < 30,
    }
    texts = [
        reasons.FACTOR_TEXTS[name].format(**row)
        for name in conditions
        if conditions[name]
    ]
    return texts[:3] or (
        reasons.LIKELY_FALLBACK if probability > 0.5 else reasons.UNLIKELY_FALLBACK
    )


def _parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _coerce_number(value, dtype):
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    if not (is_numeric_string or type(value) in (int, float)) or not math.isfinite(
        number := float(value)
    ):
        return None
    if dtype == "double":
        return number
    return int(number) if number.is_integer() and -(2**31) <= number < 2**31 else None
