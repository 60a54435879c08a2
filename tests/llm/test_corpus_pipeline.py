import pytest

import corpus_pipeline
from studytrail.storage.versions import current_version
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted,
    stopping_before_publishing,
)

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(20))


def write_tables(spark, data_dir, rows, labels):
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic bigint", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_filters_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, output
):
    # "slur" is a placeholder for a toxic word.
    toxic = [(n, f"{random_text(n, 40)} slur") for n in range(0, 300, 4)]
    clean = [(n, random_text(n, 40)) for n in range(300) if n % 4]
    injected = [
        (400, f"{random_text(1, 40)} more\nnew line"),
        (401, random_text(2, 40)),
        (402, random_text(3, 40).replace(" ", "\n")),
        (403, f"{random_text(403, 40)} {BENCHMARK_ITEM}"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    docs = write_tables(
        spark, tmp_path, [*toxic, *clean, *injected, *edge_case_documents()], labels
    )

    with stopping_before_publishing("benchmark_decontamination"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), output)
    versions = [
        current_version(spark, f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert [int(version.name[1:]) for version in versions] == [1, 1, 1, 2, 1]

    deduped_edge_cases = [
        row
        for row in dict.fromkeys(edge_case_documents())
        if row[0] not in (9002, 9003)
    ]
    expected = [
        [*clean, *injected, *edge_case_documents()],
        [*clean, (400, "new line"), *injected[2:], *edge_case_documents()],
        [*clean, (400, "new line"), injected[3], *deduped_edge_cases],
        [*clean, (400, "new line"), *deduped_edge_cases],
    ]
    for version, rows in zip(versions, expected):
        stage_df = version.table("documents")
        assert stage_df.dtypes == docs.dtypes
        assert_same_rows(
            stage_df.collect(), with_clashing_columns(documents(spark, rows)).collect()
        )
    assert_same_rows(
        collect_sorted(mixed_df, "doc_id", "text", "epoch"),
        [(*row, 1) for row in expected[-1]],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input(spark, tmp_path, stage):
    docs = write_tables(spark, tmp_path, [], [])
    result_df = stage(spark, docs, str(tmp_path))
    assert result_df.drop("epoch").dtypes == docs.dtypes and result_df.collect() == []
