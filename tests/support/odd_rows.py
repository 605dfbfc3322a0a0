"""Small edge-case tables with missing values, ties, extremes, duplicates and skewed keys (a third of all rows).

All customers, corrupted lines, malformed request bodies and LLM replies are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from functools import cache
from math import inf, nan

from callyield.features import (
    FEATURES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    export_name,
)

# Just before a daylight saving time transition in the test time zone.
START = datetime(2024, 3, 10, 1, 30)

# Maps each feature to (typical values, edge-case values).
VALUES = {
    "age": ([24, 25, 35, 41, 54, 55, 65, 99], [-1, 0, 100, 2**31 - 1]),
    "job": (
        ["admin.", "retired", "student", "services"],
        ["Admin.", "", "nan", "教師", "\U0001f600", "～", 'a;"b"\n'],
    ),
    "marital": (["married", "single", "unknown"], ["viúvo", "viu\u0301vo"]),
    "education": (["basic.4y", "high.school"], ["x" * 3000]),
    "credit_default": (["no", "unknown"], ["No"]),
    "housing": (["no", "yes"], ["", "yes "]),
    "loan": (["no", "yes"], [" no"]),
    "contact": (["cellular", "telephone"], ["Cellular"]),
    "month": (["may", "mar", "oct"], ["07", "sept"]),
    "day_of_week": (["mon", "fri"], ["sat"]),
    "duration": ([30, 99, 100, 180, 300, 301, 640, 1500], [-1, 0, 7200]),
    "campaign": ([1, 2, 10, 11], [0, 64]),
    "pdays": ([999, 999, 29, 30], [-1, 1000]),
    "previous": ([0], [0]),
    "poutcome": (["nonexistent", "failure", "success"], ["Success"]),
    "emp_var_rate": ([1.1, -1.5, -1.8, 0.0], [nan, inf, -inf, -0.0]),
    "cons_price_idx": ([93.2, 92.201, 94.767], [nan, 1e9]),
    "cons_conf_idx": ([-36.4, -50.0, -26.9], [-inf, 0.0]),
    "euribor3m": ([4.8, 0.6, 1.5, 2.262], [nan, inf, 5.6]),
    "nr_employed": ([5099.1], [nan]),
}

# Request feature values as raw JSON text.
JSON_VALUES = [
    *(
        "null",
        "true",
        "45",
        "45.0",
        "45.5",
        "-0",
        "-0.0",
        "4.5e1",
        "1E400",
        "1e-400",
        "2147483647",
        "2147483648",
    ),
    *(
        "-2147483648",
        "123456789012345678901234567890123456789012345",
        "0.1234567890123456789",
        "0.00000001",
    ),
    *(
        '"45"',
        '"45.0"',
        '"045"',
        '"-7"',
        '"+45"',
        '" 45"',
        '"45\\n"',
        '"4e1"',
        '"45."',
        '".5"',
        '"٤٥"',
        '"NaN"',
        '""',
    ),
    *(
        '"caf\\u00e9 \\"x\\" \\ud83d\\ude00"',
        '"{duration} %s"',
        "[45]",
        "[]",
        '["a"]',
        '{"a":1}',
        '{"a":1,"a":2}',
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "045",
        "+45",
        ".5",
        "45.",
        "'a'",
        '"a\tb"',
        '"\\x"',
        "",
    ),
]

REPLY_TEXTS = [
    "EXPLANATION: Keen. | RECOMMENDATION: Call.",
    "EXPLANATION: no bar",
    "\x1ca | b\x1f | c",
    "",
    "|",
    "\u00a0\tEXPLANATION:EXPLANATION: twice\u2003\n|\r\nRECOMMENDATION:\u3000",
    "explanation: lower | **RECOMMENDATION:** marked\u200b",
]


def make_customer(**overrides):
    """Return a typical customer's features with the given overrides applied."""
    return {name: typical[0] for name, (typical, _) in VALUES.items()} | overrides


def make_request_body(features, **raw_overrides):
    """Build a request body; ``raw_overrides`` supplies feature values as raw JSON text."""
    members = {
        name: json.dumps(value) for name, value in features.items()
    } | raw_overrides
    return (
        "{"
        + ", ".join(f'"{export_name(name)}": {text}' for name, text in members.items())
        + "}"
    )


def make_completion_body(text):
    """Build an LLM chat completion response body containing the text."""
    return json.dumps(
        {"choices": [{"message": {"role": "assistant", "content": text}}]}
    )


def make_export_line(features, y="no"):
    """Build a well-formed, semicolon-delimited export line."""
    values = [*features.values(), y]
    return ";".join(
        '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
        for v in values
    )


@cache
def odd_tables():
    """Return the rows of all ten edge-case tables, keyed by table name."""
    rng = random.Random(7)
    contacts = _make_contacts(rng)
    requests = _make_requests(rng)
    return {
        "contacts": contacts,
        "prospects": _make_prospects(rng),
        "contact_lines": _with_duplicates(rng, _lines(rng)),
        "score_requests": _with_duplicates(rng, requests),
        "explain_replies": _with_duplicates(rng, _make_replies(rng, requests)),
        "model_scores": _with_duplicates(rng, _make_scores(rng, contacts)),
        "training_logs": _with_duplicates(rng, _make_training_logs(rng)),
        "model_trees": _make_trees(rng),
        "model_terms": _make_terms(rng),
        "scenarios": [
            {"scenario_id": 3, "title": "nothing"},
            {"scenario_id": -1, "duration": 640, "contact": "video", "euribor3m": nan},
            {"scenario_id": 2**40, "title": "all", **make_customer(emp_var_rate=-inf)},
        ],
    }


def _random_features(rng, edge_case_rate):
    return {
        name: rng.choice(
            [*edge_cases, None] if rng.random() < edge_case_rate else typical
        )
        for name, (typical, edge_cases) in VALUES.items()
    }


def _random_owner_ids(rng):
    return {
        "customer_id": rng.choice([7, 7, 7, None, *rng.sample(range(150), 5)]),
        "manager_id": rng.choice([1, 1, 1, None, *rng.sample(range(40), 5)]),
    }


def _random_timestamp(rng):
    return START + timedelta(
        days=rng.choice([0, 0, 1, 8, 22, 300]), minutes=30 * rng.randrange(4)
    )


def _random_ids(rng, count):
    return [-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 20_000), count - 2)]


def _with_duplicates(rng, rows):
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _make_contacts(rng):
    rows = []
    for contact_id in _random_ids(rng, 900):
        values = _random_features(rng, 0.12)
        subscribed = rng.random() < (0.6 if (values["duration"] or 0) > 300 else 0.1)
        values["y"] = (
            rng.choice([None, "Yes", " yes", "callback"])
            if rng.random() < 0.1
            else ("no", "yes")[subscribed]
        )
        if rng.random() < 1 / 3:
            values = make_customer(
                euribor3m=rng.choice([None, nan, inf]),
                emp_var_rate=rng.choice([0.0, -0.0]),
                y="no",
            )
        elif rng.random() < 0.05:
            values = make_customer(
                **rng.choice([{"housing": None}, {"loan": None}]), y="no"
            )
        contact_ts = _random_timestamp(rng)
        delay = timedelta(hours=24, microseconds=rng.choice([-(10**11), -1, 0, 1]))
        timestamps = {
            "contact_ts": rng.choice([contact_ts] * 9 + [None]),
            "loaded_at": contact_ts + delay,
        }
        rows.append(
            {"contact_id": contact_id, **_random_owner_ids(rng), **timestamps, **values}
        )
    return rows


def _make_prospects(rng):
    rows = [
        {
            "prospect_id": prospect_id,
            **_random_owner_ids(rng),
            "listed_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
        }
        | _random_features(rng, 0.2)
        for prospect_id in _random_ids(rng, 400)
    ]
    return (
        [row | {"job": "astronaut"} for row in rows[:9]]
        + rows[9:]
        + [{"prospect_id": 10**12}]
    )


def _make_scores(rng, contacts):
    def random_probability(model):
        if rng.random() < 0.3:
            return rng.choice(
                [None, nan, -1.0, 55.0, 0.0, -0.0, 0.29, 0.3, 0.5, 0.57, 0.6, 0.7, 1.0]
            )
        return round(rng.random(), 1) if model == "Coarse" else rng.random()

    contact_ids = [row["contact_id"] for row in contacts] + [30_000, 30_001]
    rows = [
        {
            "contact_id": contact_id,
            "model_name": model,
            "probability": random_probability(model),
        }
        for model in ("fine", "Coarse", "été")
        for contact_id in rng.sample(contact_ids, 700)
    ]
    return rows + [
        {"contact_id": contact_ids[0], "model_name": "broken", "probability": nan}
    ]


def _make_training_logs(rng):
    def maybe_corrupt(value):
        return rng.choice([None, nan, inf]) if rng.random() < 0.1 else value

    rows = [
        {
            "run_id": run_id,
            "iter": step,
            "learn_logloss": maybe_corrupt(1 / (step + 2)),
            "eval_auc": maybe_corrupt(
                round(
                    0.7
                    + min(step, 25 * run_id) / 1000
                    + rng.random() / 100
                    + (step > 300),
                    2,
                )
            ),
            "eval_logloss": maybe_corrupt(round(rng.random(), 1)),
            "passed_ms": rng.choice([None, 70 * step]),
        }
        for run_id, num_steps in enumerate([20, 90, 60, 400, 120, 1])
        for step in range(num_steps)
        if rng.random() < 0.9
    ]
    boundary_rows = [
        {"run_id": 8, "iter": step, "eval_auc": 0.5, "passed_ms": 9}
        for step in (-(2**31), 2**31 - 1)
    ]
    return rows + boundary_rows + [{"run_id": 9, "iter": -1, "passed_ms": 5}]


def _make_trees(rng):
    def random_split():
        name = rng.choice(FEATURES)
        typical, edge_cases = VALUES[name]
        if name in CATEGORICAL_FEATURES:
            return {
                "feature": name,
                "border": 0.0,
                "categories": rng.sample([*typical, *edge_cases, "nan", None], 2),
            }
        return {"feature": name, "border": float(rng.choice(typical))}

    def random_leaf():
        return rng.choice([None, nan, inf]) if rng.random() < 0.1 else rng.gauss(0, 0.5)

    invalid_splits = [
        None,
        {"feature": None},
        {"feature": "y", "categories": ["yes"]},
        {"feature": "job"},
        {"feature": "age"},
    ]
    invalid_splits.append({"feature": "duration", "border": -inf})
    tree_specs = [
        ([random_split() for _ in range(depth)], 1 << depth)
        for depth in (6, 6, 6, 6, 4, 3, 1, 0)
    ]
    tree_specs += [
        (invalid_splits, 64),
        ([random_split(), random_split()], 2),
        ([random_split()], 5),
        ([random_split()], 0),
    ]
    trees = [
        {
            "tree_id": tree_id,
            "splits": splits,
            "leaves": [random_leaf() for _ in range(num_leaves)],
        }
        for tree_id, (splits, num_leaves) in zip(
            rng.sample(range(-9, 99), len(tree_specs)), tree_specs
        )
    ]
    return trees + [
        {
            "tree_id": 100,
            "splits": [{"feature": "duration", "border": 300.0}],
            "leaves": [-0.7, 1.1],
        }
    ]


def _make_terms(rng):
    terms = [
        {
            "feature": name,
            "categories": [None, *typical, "nan", typical[0]],
            "center": 1.0,
            "spread": 2.0,
        }
        for name, (typical, _) in VALUES.items()
        if name in CATEGORICAL_FEATURES
    ]
    terms += [
        {"feature": name, "center": float(VALUES[name][0][0]), "spread": 700.0}
        for name in NUMERIC_FEATURES
    ]
    terms += [
        {
            "feature": "job",
            "categories": [*map(str, range(300)), "student"],
            "center": 0.0,
            "spread": 300.0,
        },
        {"feature": "loan", "center": 0.5, "spread": 1.0},
        {"feature": "height", "center": 0.0, "spread": 1.0},
        {"feature": "age", "center": 1.0, "spread": 0.0},
        {"feature": "age", "center": nan, "spread": 1.0},
        {"feature": "age", "center": 1.0},
        {"weight": nan},
        {},
        {},
    ]
    return [
        {"term_id": term_id, "weight": rng.gauss(0, 0.4), **term}
        for term_id, term in enumerate(terms)
    ]


def _corrupt_text(rng, text, replacements):
    pos = rng.randrange(len(text) + 1)
    return text[:pos] + rng.choice(replacements) + text[pos + rng.randrange(3) :]


def _lines(rng):
    header = ";".join(f'"{export_name(name)}"' for name in (*FEATURES, "y"))
    fields = make_export_line(make_customer()).split(";")
    cells = ["", '""', "NA", '"n/a"', "None", "none"]
    cells += [" 4", "4 ", "+4", "-0", "007", '"12"', "1.0", "1.", ".5", "1e3", "٤"]
    cells += ["2147483648", "-2147483648", "9" * 400, "0" * 30 + "1"]
    cells += ['"a;b"', '"a""b"', '""""', '"a"b', 'a"b', '"a', ' "a"']
    cells += ['"' + 'x""' * 20_000 + '"', "4\r", "4\u2028"]
    raw_lines = [
        ";".join([*fields[:pos], cell, *fields[pos + 1 :]])
        for cell in cells
        for pos in (0, 1, 19, 20)
    ]
    raw_lines += ["", "  ", "\r", " \r", "\r\r", "\t"]
    raw_lines += [
        header,
        ";" * 20,
        ";" * 21,
        ",".join(fields),
        make_export_line(make_customer()) + "\r",
    ]
    raw_lines += [
        make_export_line(_random_features(rng, 0), rng.choice(["yes", "no"]))
        for _ in range(60)
    ]
    raw_lines += [
        _corrupt_text(
            rng,
            make_export_line(_random_features(rng, 0)),
            ['"', '""', ";", "", " ", "-", "."],
        )
        for _ in range(400)
    ]
    headers = [
        header,
        f"\ufeff{header}\r",
        header.replace('"', ""),
        header.upper(),
        f"{header} ",
        "",
        None,
    ]
    files = [
        [first_line, *raw_lines[file_id :: len(headers)]]
        for file_id, first_line in enumerate(headers)
    ] + [[header]]
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "received_at": START + timedelta(hours=11 * file_id),
            "raw_line": raw_line,
        }
        for file_id, lines in enumerate(files)
        for line_no, raw_line in enumerate(lines, 1)
        if raw_line is not None
    ]


def _make_requests(rng):
    valid_body = make_request_body(make_customer())
    bodies = [make_request_body(_random_features(rng, 0)) for _ in range(250)]
    bodies += [
        make_request_body(make_customer(), **{name: text})
        for text in JSON_VALUES
        for name in ("age", "job", "emp_var_rate")
    ]
    bodies += [None, "", " ", "null", "5", '"a"', "{}", "[]"]
    bodies += [
        f"[{valid_body}]",
        f" \n{valid_body}\t",
        f"\ufeff{valid_body}",
        "age=45&job=x",
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            "x",
            "]",
            ",",
            valid_body,
            f",{valid_body}",
            ',{"_seal":0}]',
            "//",
            "\0",
        )
    ]
    extras = ['"age": 30', '"age": null', '"emp_var_rate": "bad"', '"_seal": "x"']
    extras += ["", '"n": {"age": 1, "age": []}', '"n": NaN', f'"n": "{"é" * 60_000}"']
    bodies += [f"{valid_body[:-1]}, {extra}}}" for extra in extras]
    bodies += [
        valid_body.replace(*replacement)
        for replacement in (
            ("emp.var.rate", "emp_var_rate"),
            ("age", "Age"),
            ('"', "'"),
        )
    ]
    bodies += [
        valid_body.replace("default", "credit_default"),
        valid_body.replace('"age"', '"\\u0061ge"'),
    ]
    bodies += [
        make_request_body(make_customer(), emp_var_rate='null, "emp_var_rate": 1.1')
    ]
    bodies += [
        _corrupt_text(
            rng, make_request_body(_random_features(rng, 0)), [*'"{}[],:\\ -.e0', ""]
        )
        for _ in range(400)
    ]
    endpoints = [
        ("/predict", "/explain"),
        ("/explain", "/predict", "/health", "/Predict", "/explain/"),
    ]
    return [
        {
            "request_id": 10 * index + variant,
            "endpoint": endpoint,
            "received_at": _random_timestamp(rng),
            "body": body,
        }
        for index, body in enumerate(bodies)
        for variant, endpoint in enumerate(endpoints[index % 50 == 1])
    ]


def _make_replies(rng, requests):
    explain_requests = [row for row in requests if row["endpoint"] == "/explain"][:300]
    explain_requests.append({"request_id": -5, "received_at": START})
    bodies = [
        make_completion_body(content)
        for content in (*REPLY_TEXTS * 4, None, 5, ["a"], {"a": "b"})
    ]
    bodies += [
        None,
        "",
        "<html>",
        make_completion_body("cut")[:-2],
        make_completion_body("tail") + "x",
        f"[{make_completion_body('listed')}]",
    ]
    bodies += [
        '{"choices": []}',
        '{"choices": {"message": {"content": "no list"}}}',
        '{"choices": [null]}',
    ]
    bodies += ['{"choices": [{"message": {"content": "first"}}, 7]}']
    bodies += ['{"choices": [7, {"message": {"content": "second"}}]}']
    bodies += [
        '{"choices": [{"message": {"content": "old", "content": "new"}}]}',
        '{"choices": [{"message": "flat"}]}',
    ]
    delays = [
        timedelta(microseconds=delay_us)
        for delay_us in (-1, 0, 3 * 10**6, 15 * 10**6, 15 * 10**6 + 1, 10**9)
    ]
    rows = []
    for reply_id in rng.sample(range(5_000), 900):
        request = rng.choice(
            [
                explain_requests[0],
                rng.choice(explain_requests),
                rng.choice(explain_requests),
            ]
        )
        rows.append(
            {
                "reply_id": reply_id,
                "request_id": request["request_id"],
                "replied_at": request["received_at"] + rng.choice(delays),
                "http_status": rng.choice([200] * 8 + [299, 199, 300, None]),
                "body": rng.choice(bodies),
            }
        )
    return rows
