"""Tests for job entry points on synthetic data: custom column layouts, fallbacks, reruns and the CLI."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lossrank import (
    LoanLayout,
    LossModel,
    RunOptions,
    inspect_loans,
    rank_csv_files,
    rank_loans,
    score_csv_files,
)
from lossrank.cli import main
from lossrank.cohort.labels import label_cohort
from lossrank.cohort.splits import temporal_split
from lossrank.features.roles import select_features, write_training_table
from lossrank.plans.experiments import compare_variants
from lossrank.runtime import get_checkpoint_dir
from tests.support import assert_same_rows, make_synthetic_loans, to_pandas

CUSTOM_COLUMN_NAMES = {
    "listing_key": "Account No.",
    "loan_status": "State",
    "listing_creation_date": "Opened",
    "principal_borrowed": "Amount (net)",
    "lp_net_principal_loss": "WriteOff",
    "risk_grade": "Rating `A-G`",
}
CUSTOM_LAYOUT = {
    "listing_key": "Account No.",
    "status": "State",
    "listing_date": "Opened",
    "exposures": ("Preferred", "Amount (net)"),
    "loss": "WriteOff",
}


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark)


@pytest.fixture(scope="module")
def plain_run(loans, tmp_path_factory):
    return run(loans, tmp_path_factory.mktemp("plain"))


@pytest.fixture(scope="module")
def other_export(loans, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "loans.csv"
    to_pandas(loans).drop(columns="row_id").rename(columns=CUSTOM_COLUMN_NAMES).to_csv(
        path, index=False
    )
    return str(path)


def run(loans, base_dir, **options):
    return rank_loans(
        loans,
        str(base_dir / "out"),
        str(base_dir / "model"),
        RunOptions(k=50, **options),
    )


def test_leakage_columns_and_partitioning_do_not_affect_worklist(
    loans, plain_run, tmp_path
):
    leaked_label = F.expr("double(loan_status = 'Defaulted')")
    leakage_cols = (
        "closed_date",
        "estimated_loss",
        "principal_outstanding",
        "lp_fees",
        "amount_delinquent",
        "loan_number",
    )
    leaky_df = loans.withColumns(dict.fromkeys(leakage_cols, leaked_label)).repartition(
        5
    )
    assert_same_rows(run(leaky_df, tmp_path).worklist, plain_run.worklist)


def test_holdout_rows_do_not_affect_model_weights(loans, plain_run, tmp_path):
    is_test = f"listing_creation_date >= '{plain_run.report.cutoff.date()}'"
    overrides = {
        "risk_grade": f"if({is_test}, 'new', risk_grade)",
        "income": f"if({is_test}, -1, income)",
    }
    model = run(
        loans.withColumns({name: F.expr(expr) for name, expr in overrides.items()}),
        tmp_path,
    ).model
    [actual], [expected] = (
        model.default_model.members,
        plain_run.model.default_model.members,
    )
    weights = [
        list(to_pandas(member.logistic.weight_table().orderBy("slot")).weight)
        for member in (actual, expected)
    ]
    assert weights[0] == pytest.approx(weights[1], rel=1e-9)


def test_csv_with_custom_layout_produces_same_worklist(
    spark, other_export, plain_run, tmp_path
):
    output_dirs = str(tmp_path / "out"), str(tmp_path / "model")
    result = rank_csv_files(
        spark, other_export, *output_dirs, RunOptions(k=50), LoanLayout(**CUSTOM_LAYOUT)
    )
    assert result.report.exposure_column == "Amount (net)"
    renamed_df = result.worklist.toDF(*plain_run.worklist.columns)
    assert_same_rows(renamed_df.drop("row_id"), plain_run.worklist.drop("row_id"))


def test_lender_specific_column_names_resolve_without_layout(
    spark, loans, plain_run, tmp_path
):
    export = to_pandas(loans).rename(
        columns=lambda name: name.title().replace("_", "").replace("Lp", "LP_")
    )
    leakage_cols = ["LP_Fees", "ClosedDate", "AcmePrincipalOutstanding", "LoanKey"]
    export = export.assign(
        **dict.fromkeys(leakage_cols, export.LoanStatus == "Defaulted")
    )
    export.rename(columns={"PrincipalBorrowed": "AcmePrincipalBorrowed"}).to_csv(
        tmp_path / "in.csv", index=False
    )
    with (tmp_path / "in.csv").open("a") as file:
        file.write("too long," * 20)

    output_dirs = str(tmp_path / "out"), str(tmp_path / "model")
    result = rank_csv_files(
        spark, str(tmp_path / "in.csv"), *output_dirs, RunOptions(k=50)
    )
    assert_same_rows(result.worklist, plain_run.worklist)
    assert result.report.features == [
        "AcmePrincipalBorrowed",
        "RiskGrade",
        "Income",
        "IsHomeowner",
        "Club",
    ]
    assert [result.report.roles[name] for name in leakage_cols] == ["leakage"] * 3 + [
        "id"
    ]
    assert (
        result.report.n_rejected
        == spark.read.parquet(f"{output_dirs[0]}/rejected_records").count()
        == 1
    )


@pytest.mark.parametrize(
    "extra, complaint",
    [
        ("ClosedDate", "looks like closed_date"),
        ("ListingKey", "same column"),
        ("Side", "overwrite"),
    ],
)
def test_select_features_rejects_leaky_or_conflicting_column_names(
    loans, extra, complaint
):
    with pytest.raises(ValueError, match=complaint):
        select_features(label_cohort(loans.selectExpr("*", f"1 AS {extra}")))


def test_scores_are_consistent_across_dirty_clean_and_single_row_files(
    spark, loans, tmp_path
):
    dirty = to_pandas(loans).assign(
        risk_grade=lambda pdf: (pdf.row_id % 5 + 1).astype(str)
    )
    dirty.loc[0, "risk_grade"] = "1d"
    datasets = {
        "dirty": dirty,
        "clean": dirty[1:],
        "alone": dirty[3:4].rename(columns={"risk_grade": "RiskGrade"}),
    }
    for name, pdf in datasets.items():
        pdf.to_csv(tmp_path / f"{name}.csv", index=False)
    model_dir = str(tmp_path / "model")
    rank_csv_files(spark, str(tmp_path / "dirty.csv"), str(tmp_path / "out"), model_dir)
    dirty_scores, *other_scores = (
        dict(
            score_csv_files(spark, f"{tmp_path}/{name}.csv", model_dir, str(tmp_path))[
                "row_id", "pd_pred"
            ].collect()
        )
        for name in datasets
    )
    assert all(
        scores and scores.items() <= dirty_scores.items() for scores in other_scores
    )


def test_missing_keys_and_dates_use_fallbacks_and_rerun_only_adds_versions(
    loans, tmp_path
):
    minimal_df = loans.drop("row_id", "listing_key", "listing_creation_date")
    first_run = run(minimal_df, tmp_path, calibrate=True)
    assert (first_run.report.split_method, first_run.worklist.columns[:3]) == (
        "stratified",
        ["rank", "row_id", "loan_status"],
    )
    (tmp_path / "out" / "notes.txt").write_text("kept")
    assert_same_rows(
        run(minimal_df, tmp_path, calibrate=True).worklist, first_run.worklist
    )
    exports = tmp_path.glob("out/top_50_ranked_accounts/*/*.csv")
    assert sorted(path.parent.name for path in exports) == ["version=1", "version=2"]
    assert len(list(tmp_path.glob("model/version=*"))) == 2
    assert (tmp_path / "out" / "notes.txt").exists()


@pytest.mark.parametrize("options", [{"k": -1}, {"test_share": 0}, {"test_share": 1}])
def test_invalid_run_options_raise(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        RunOptions(**options)


def test_variant_rerun_upserts_its_result_row(loans, tmp_path):
    compare_variants(
        loans, str(tmp_path), [(False, False), (True, False)], RunOptions(k=10)
    )
    results = compare_variants(loans, str(tmp_path), [(True, False)], RunOptions(k=20))
    assert results.select("snapshot", "k").orderBy("snapshot").collect() == [
        (False, 10),
        (True, 20),
    ]


@pytest.mark.parametrize("snapshot", [False, True])
def test_training_table_partition_is_readable_independently(
    spark, loans, tmp_path, snapshot
):
    extended_df = loans.selectExpr(
        "*", "1D AS amount_delinquent", "'x' AS sent_at", "7 AS Loss"
    )
    split = temporal_split(label_cohort(extended_df))
    write_training_table(split, str(tmp_path), snapshot)
    test = spark.read.parquet(
        str(tmp_path / "training_table" / "version=1" / "side=test")
    )
    assert test.count() == split.n_test
    assert test.select("sent_at", "Loss").distinct().collect() == [("x", 7)]
    assert ("amount_delinquent" in test.columns) == snapshot


def test_inspect_loans_handles_missing_status_and_date_columns(loans):
    report = inspect_loans(
        loans.withColumnRenamed("loan_status", "AccountStatus").drop(
            "listing_creation_date"
        )
    )
    entries = {(row.section, row.item): row.value for row in report.collect()}
    assert (
        entries["absent", "loan_status"]
        == entries["absent", "listing_creation_date"]
        == 1
    )
    assert entries["status_candidate", "AccountStatus"] == 1
    assert (
        entries["label_field", "principal_borrowed"],
        entries["label_field", "loan_original_amount"],
    ) == (1, 0)


def test_cli_inspect_rank_and_score(spark, other_export, tmp_path, capsys):
    (tmp_path / "layout.json").write_text(json.dumps(CUSTOM_LAYOUT))
    source_args = ["--csv", other_export, "--layout", str(tmp_path / "layout.json")]
    dir_args = [
        "--out-dir",
        str(tmp_path / "out"),
        "--model-dir",
        str(tmp_path / "model"),
    ]

    main(["inspect", *source_args, "--row-limit", "70"])
    assert "shape\trows\t70.0" in capsys.readouterr().out
    main(
        [
            "rank",
            *source_args,
            *dir_args,
            "--row-limit",
            "900",
            "--test-share",
            "0.3",
            "--k",
            "7",
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["n_raw"], report["options"]["test_share"]) == (900, 0.3)
    assert (tmp_path / "out" / "top_7_ranked_accounts").is_dir()
    main(["score", "--csv", other_export, *dir_args])
    assert "Scored 1200 loans" in capsys.readouterr().out


def test_cli_refresh(spark, tiny_dir, tmp_path):
    table_args = [
        "--table",
        f"{tiny_dir}/loan_book.parquet",
        "--updates",
        f"{tiny_dir}/loan_updates.parquet",
    ]
    main(
        [
            "refresh",
            *table_args,
            "--out-dir",
            str(tmp_path),
            "--model-dir",
            str(tmp_path),
            "--k",
            "5",
        ]
    )
    [worklist_path] = tmp_path.glob("top_5_ranked_accounts/version=1/*.csv")
    header, *accounts = worklist_path.read_text().splitlines()
    assert (header, len(accounts)) == (
        "listing_key,loan_status,pd_pred,lgd_pred,ead,el_pred",
        5,
    )
    assert 0 < LossModel.load(spark, str(tmp_path)).lgd < 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
