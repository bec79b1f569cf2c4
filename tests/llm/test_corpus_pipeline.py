"""Tests for the corpus pipeline with injected bad records. All texts, including the abusive ones, are synthetic."""

import corpus_pipeline
from lossrank.runtime import create_small_df
from lossrank.sources.tables import write_scratch_table
from tests.llm.support import DOC_SCHEMA, generate_text, with_conflicting_columns


def write_tables(spark, output_dir, texts, labels):
    docs = with_conflicting_columns(
        create_small_df(
            spark, [(doc_id, text, "en", None) for doc_id, text in texts], DOC_SCHEMA
        )
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean_rows = [
        (0, generate_text(0, 5000)),
        *((n, generate_text(n, 80)) for n in range(1, 100)),
    ]
    bad_rows_by_stage = [
        [(100 + n, f"{generate_text(n, 80)} Shut up, dimwit.") for n in range(30)],
        [
            (200, None),
            (201, "too short"),
            (202, "buy this thing now ok " * 9),
            (203, generate_text(7, 80).replace(" ", " | ")),
        ],
        [(300, generate_text(1, 80)), (301, f"{generate_text(0, 5000)} Postscript.")],
    ]
    labels = [(n, int(n >= 100)) for n in range(0, 130, 2)]
    docs = write_tables(spark, tmp_path, sum(bad_rows_by_stage, clean_rows), labels)
    columns = docs.columns
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = write_scratch_table(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        assert sorted(docs.select("doc_id", "text").collect()) == sum(
            bad_rows_by_stage[stage_number:], clean_rows
        )

    chunks_by_doc = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .toPandas()
        .groupby("doc_id")
    )
    assert list(chunks_by_doc.groups) == list(range(100))
    assert list(chunks_by_doc.length.sum()) == list(chunks_by_doc.doc_tokens.max())


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
