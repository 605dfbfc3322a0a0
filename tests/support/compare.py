"""DataFrame assertions that ignore row order and tolerate floating-point rounding error."""

import math


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, given as tuples or dicts in column order."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in expected),
        key=_sort_key,
    )
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(got, want), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_table(df, expected):
    """Assert that the DataFrame has the same columns and rows as the expected Arrow table."""
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} are not {expected.column_names}"
    assert_rows(df, expected.to_pylist())


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, want):
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(want)
        )
    return type(got) is type(want) and got == want
