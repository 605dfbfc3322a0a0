"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from callyield.jobs import get_all_jobs
from callyield.statements import load_statements
from tests.support.compare import assert_table
from tests.support.odd_rows import START, make_customer
from tests.support.tables import run_query, write_tables

JOBS = get_all_jobs()
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_table(JOBS[name](spark, data_dir), run_query(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "roc_auc",
            "roc_curves",
            "model_comparison",
            "threshold_sweep",
            "call_budget_capture",
            "campaign_gain",
        ),
    ],
)
def test_job_matches_reference_sql_for_single_negative_example(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path,
        contacts=[{"contact_id": 1, "loaded_at": START, **make_customer(y="no")}],
        model_scores=[
            {"contact_id": 1, "model_name": model, "probability": 0.5} for model in "ab"
        ],
    )
    assert_table(JOBS[name](spark, input_dir), run_query(input_dir, STATEMENTS[name]))
