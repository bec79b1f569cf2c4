"""Tests for reading and writing files on disk. All contents, including malformed lines, are synthetic."""

import csv
import io
import random

import pytest

from lossrank import read_csv_loans
from lossrank.cohort.branch_cohort import refused_files
from lossrank.outreach.replay import write_daily_worklists
from lossrank.outreach.worklists import contact_order, export_worklist
from lossrank.runtime import create_small_df
from lossrank.sources.branch_files import (
    load_branch_files,
    parse_files,
    read_files,
    get_valid_records,
)
from lossrank.sources.csv_export import get_first_valid_records, load_export, read_lines
from lossrank.sources.tables import get_latest_partition_paths, read_latest, write_table
from lossrank.sources.worklist_files import (
    read_worklist,
    worklist_path,
    write_team_worklists,
)
from tests.support import assert_same_rows, physical_plan, spark_settings, write_files


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, like_a_cluster):
    files = {
        "b.csv": [f"b{n}" * (n % 5) for n in range(900)],
        "a.csv": ["only"],
        "c.csv": ["c", "", "x\ry"],
    }
    input_dir = write_files(
        tmp_path, {name: "\r\n".join(lines).encode() for name, lines in files.items()}
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, input_dir).orderBy("line_id").collect()
    expected = [
        (name, line_no, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], start=1)
    ]
    assert [
        (row.file_name.rpartition("/")[2], row.line_no, row.line_text) for row in lines
    ] == expected
    assert [row.line_id for row in lines] == list(range(1, len(expected) + 1))


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"x.csv": b'key,amount\nk1,1d\n\nk2,2,3\n"k3,4\nk4\n'}
    )
    loans_df = load_export(
        read_lines(spark, input_dir),
        str(tmp_path / "out"),
        {"key": "string", "amount": "double"},
    )
    assert loans_df.orderBy("line_id").collect() == [
        (2, 0, "k1", None),
        (6, 1, "k4", None),
    ]
    rejected_df = (
        read_latest(spark, str(tmp_path / "out" / "rejected_lines"))
        .orderBy("line_no")
        .drop("file_name")
    )
    assert rejected_df.collect() == [
        (4, "too_many_fields", "k2,2,3"),
        (5, "unclosed_quote", '"k3,4'),
    ]


def test_schema_is_inferred_from_loaded_records(spark, tmp_path):
    header = b"listing_key,n,flag,late.junk,day,job,job\n"
    files = {
        "1.csv": header + b"007,1,True,1,2020-01-01,caf\xe9,x\n",
        "2.csv": header + b'8,N/A,false,"1,000"\n',
    }
    read_options = {"path": write_files(tmp_path, files), "encoding": "ISO-8859-1"}
    loans_df = read_csv_loans(spark, **read_options).loans
    assert loans_df.columns == [
        "row_id",
        "listing_key",
        "n",
        "flag",
        "late.junk",
        "day",
        "job",
        "job_7",
    ]
    assert loans_df.orderBy("row_id").drop("row_id").collect() == [
        ("007", 1.0, True, "1", "2020-01-01", "café", "x"),
        ("8", None, False, "1,000", None, None, None),
    ]
    assert [
        row["late.junk"]
        for row in read_csv_loans(spark, **read_options, row_limit=1).loans.collect()
    ] == [1.0]


def test_row_limit_spans_files_and_skips_remaining_files(spark, tmp_path):
    files = {f"part {index}.csv": f"n\n{index}\n".encode() for index in range(8)}
    input_dir = write_files(
        tmp_path, files | {"part 1.csv": b'n\n"broken\n', "z.csv": b"another header\n"}
    )
    loans_df = read_csv_loans(spark, input_dir, row_limit=3).loans
    assert [row.n for row in loans_df.orderBy("row_id").collect()] == [0, 2, 3]


def test_reads_multiline_fields_and_strips_byte_order_mark(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"x.csv": '\ufeff"note",n\r\n"one\r\ntwo",2\r\n'.encode()}
    )
    assert read_csv_loans(spark, input_dir).loans.first().asDict() == {
        "row_id": 1,
        "note": "one\r\ntwo",
        "n": 2,
    }


@pytest.mark.parametrize("split_bytes, batch_lines", [(700, 10_000), (1 << 20, 3)])
def test_multiline_fields_are_parsed_across_split_and_batch_boundaries(
    spark, tmp_path, split_bytes, batch_lines
):
    rng = random.Random(split_bytes)
    notes = [
        "x"
        + "".join(rng.choices(['"', ",", "\n", "\r\n", "word"], k=rng.randint(0, 12)))
        for _ in range(200)
    ]
    rows = [
        (2**53 + 1 + n, note, note[::-1])
        for n, note in enumerate([*notes, "long\n" * 300])
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("row_id", "note", "other"), *rows])
    malformed_tail = '1,5" nail\n2,"a\nb",c,d\n3,"open\n4,x\n'
    files = {
        "a.csv": (buffer.getvalue() + malformed_tail).encode(),
        "b.csv": b"\nrow_id,note,other\n5",
    }
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with spark_settings(spark, spark_conf):
        result = read_csv_loans(spark, write_files(tmp_path, files))
    assert result.loans.orderBy("row_id").collect() == [
        (1, '5" nail', None),
        (5, None, None),
        *rows,
    ]
    rejected_rows = (
        result.rejected.orderBy("record_no")
        .selectExpr("record_no", "reason", "left(text, 7)")
        .collect()
    )
    assert rejected_rows == [
        (203, "too_many_fields", '2,"a\nb"'),
        (204, "unclosed_quote", '3,"open'),
    ]
    assert result.n_rejected == 2


def test_single_line_mode_rejects_only_line_with_unclosed_quote(spark, tmp_path):
    result = read_csv_loans(
        spark,
        write_files(tmp_path, {"x.csv": b'n,note\n1,"cut\n2,"whole"\n'}),
        single_line=True,
    )
    assert result.loans.select("n", "note").collect() == [(2, "whole")]
    assert result.rejected.drop("file_name").collect() == [
        (1, "unclosed_quote", '1,"cut')
    ]


def test_get_first_valid_records_uses_predicate_pushdown(spark, tmp_path):
    line_text_expr = "if(id < 30, 'a,b', 'a') AS line_text"
    lines_df = spark.range(1000).selectExpr(
        "id * 5 AS line_id", "id + 1 AS line_no", line_text_expr
    )
    lines_df.write.parquet(str(tmp_path / "lines"))
    records_df = get_first_valid_records(
        spark.read.parquet(str(tmp_path / "lines")), 1, 3
    )
    assert 3 <= records_df.count() < 100
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "LessThanOrEqual(line_id" in physical_plan(records_df)


def test_files_with_differing_headers_load_only_as_branch_files(spark, tmp_path):
    files = {
        "a.csv": b"loan_status,term_months\nCurrent,36\n",
        "b.csv": b"shelf,lp_net_principal_loss\nB7,5\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    with pytest.raises(ValueError, match="differing headers"):
        read_csv_loans(spark, input_dir)

    parsed_files = parse_files(read_files(spark, input_dir))
    assert physical_plan(get_valid_records(parsed_files)).count("Exchange") == 1
    loans_df = load_branch_files(parsed_files, str(tmp_path / "out")).orderBy("file_id")
    assert loans_df.select(
        "term_months", "lp_net_principal_loss", "other_fields"
    ).collect() == [
        (36, None, {}),
        (None, 5.0, {"shelf": "B7"}),
    ]
    missing_exposure = "principal_borrowed or loan_original_amount"
    assert refused_files(parsed_files).orderBy("file_name").drop(
        "file_id"
    ).collect() == [
        ("a.csv", [missing_exposure, "lp_net_principal_loss"]),
        ("b.csv", ["loan_status", missing_exposure]),
    ]


@pytest.fixture
def accounts(spark):
    keys = [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "N/A",
        "#1",
        "教師",
    ]
    rows = [(row_id, key, 123456789.123 / 7**row_id) for row_id, key in enumerate(keys)]
    return create_small_df(
        spark, rows, "row_id bigint, listing_key string, el_pred double"
    ).repartition(3)


@pytest.mark.parametrize("k, dropped", [(20, []), (3, ["listing_key"]), (0, [])])
def test_worklist_round_trips_and_supersedes_previous_version(
    spark, accounts, tmp_path, k, dropped
):
    export_worklist(accounts, contact_order("-el_pred"), str(tmp_path), k)
    ranked_df = export_worklist(
        accounts.drop(*dropped), contact_order(), str(tmp_path), k
    ).drop("row_id")
    reloaded_df = read_worklist(
        spark, worklist_path(str(tmp_path), k), ranked_df.drop("rank").schema
    )
    assert_same_rows(reloaded_df, ranked_df, tolerance=0)
    [csv_path] = (tmp_path / f"top_{k}_ranked_accounts" / "version=2").glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(ranked_df.columns[1:])


def test_teams_with_similar_names_are_written_to_separate_files(spark, tmp_path):
    teams = [None, "", "Häv", "HÄV", "Häv ", "a/b"]
    ranked_df = create_small_df(
        spark,
        [(team, rank) for rank in (2, 3, 1) for team in teams],
        "region string, rank bigint",
    )
    write_team_worklists(ranked_df, "region", str(tmp_path))
    paths = tmp_path.glob("team_worklists/version=1/*/*.csv")
    records_by_file = [
        list(csv.DictReader(path.read_text().splitlines())) for path in paths
    ]
    assert [[record["rank"] for record in records] for records in records_by_file] == [
        ["1", "2", "3"]
    ] * len(teams)


def test_writes_preserve_existing_files_and_reads_skip_failed_versions(spark, tmp_path):
    table_path = write_files(tmp_path / "batch=10", {"notes.txt": b"kept"})
    first_version_df = write_table(spark.range(3), table_path)
    existing_paths = set(tmp_path.rglob("*"))
    for target_path in (table_path, f"{tmp_path}/batch=11"):
        with pytest.raises(Exception, match="stopped"):
            write_table(
                spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"),
                target_path,
            )
    assert read_latest(spark, table_path).count() == 3

    write_table(spark.range(5), table_path)
    write_table(spark.range(0), f"{tmp_path}/batch=9")
    assert (first_version_df.count(), read_latest(spark, table_path).count()) == (3, 5)
    assert existing_paths < set(tmp_path.rglob("*"))
    partition_paths = get_latest_partition_paths(spark, str(tmp_path), "batch")
    assert list(partition_paths.items()) == [
        (9, f"{tmp_path}/batch=9/version=1"),
        (10, f"{tmp_path}/batch=10/version=3"),
    ]


def test_write_daily_worklists_replaces_only_written_partitions(spark, tmp_path):
    worklists_df = spark.range(3).selectExpr(
        "date_from_unix_date(int(id)) AS work_date", "'old' AS edition"
    )
    write_daily_worklists(worklists_df, str(tmp_path))
    result_df = write_daily_worklists(
        worklists_df.filter("day(work_date) = 2").replace("old", "new"), str(tmp_path)
    )
    assert [row.edition for row in result_df.orderBy("work_date").collect()] == [
        "old",
        "new",
        "old",
    ]
