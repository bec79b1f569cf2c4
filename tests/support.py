"""Test helpers for building inputs, comparing tables and running SQL definitions in DuckDB."""

import io
import math
from contextlib import contextmanager, redirect_stdout

import duckdb
import numpy as np
import pandas as pd

TABLES = ("loan_book", "loan_updates", "export_lines", "legacy_files", "region_economy")


def make_synthetic_loans(spark, n_rows=1200):
    """Return a small synthetic loan book with missing values, where grade and income predict default."""
    default_condition = "pmod(hash(id), 100) < 8 + id % 5 * 9 + id % 7 * 2"
    return spark.range(0, n_rows, numPartitions=2).selectExpr(
        "id AS row_id",
        "concat('L', id) AS listing_key",
        "string(date_from_unix_date(int(17000 + id div 2))) AS listing_creation_date",
        f"CASE WHEN id % 11 = 0 THEN 'Current' WHEN {default_condition} THEN 'Defaulted' ELSE 'Completed' END AS loan_status",
        "if(id % 17 = 0, NULL, double(1000 + id * 37 % 9000)) AS principal_borrowed",
        "if(id % 13 = 0, NULL, char(65 + id % 5)) AS risk_grade",
        "if(id % 19 = 0, NULL, 9000D - id % 7 * 1000) AS income",
        "id % 3 = 0 AS is_homeowner",
        "concat('club ', id % 23) AS club",
        "double(id * 53 % 2000 * (1 + id % 5)) AS lp_net_principal_loss",
    )


def write_files(output_dir, contents):
    output_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dictionaries."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def records(table):
    return (
        table if isinstance(table, list) else [row.asDict() for row in table.collect()]
    )


def to_pandas(df):
    return pd.DataFrame(records(df), columns=df.columns)


def assert_worklist_matches(worklist, scored_loans, k=500):
    """Assert that the worklist contains the top ``k`` rows of ``scored_loans`` in descending order of expected loss."""
    worklist = worklist.sort_values("rank")
    assert list(worklist["rank"]) == list(range(1, min(k, len(scored_loans)) + 1))
    assert worklist.el_pred.is_monotonic_decreasing
    np.testing.assert_allclose(
        worklist.el_pred, scored_loans.el_pred.nlargest(k), rtol=2e-3
    )
    joined = worklist.merge(
        scored_loans,
        on=["row_id", "listing_key", "loan_status"],
        suffixes=("", "_expected"),
    )
    assert len(joined) == len(worklist)
    for column in {"lgd_pred", "ead", "y_pd", "y_lgd", "y_el"} & set(worklist.columns):
        np.testing.assert_allclose(joined[column], joined[f"{column}_expected"])
    assert (joined.pd_pred - joined.pd_pred_expected).abs().mean() < 1e-4


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both tables contain the same rows in any order, allowing for floating-point summation error."""
    actual, expected = (
        sorted(records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[column], expected_row[column], tolerance)
            for column in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_fields = [
        f"{name}={value!r}"
        for name, value in row.items()
        if not isinstance(value, (float, type(None)))
    ]
    return exact_fields, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
