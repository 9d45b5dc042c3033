"""Integration tests for the corpus pipeline stages."""

from pathlib import Path

import pytest

import corpus_pipeline
from starloom.llm.workspace import store_result, workspace
from starloom.sources.scratch import scratch_root
from tests.llm.support import (
    assert_contiguous_packing,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import bag


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 200), "xx", f"s{i % 3}") for i in range(100, 190)
    ]
    bad_row_by_stage = {
        "language_id": (900, "0123 4567 " * 40, "xx", "s0"),
        "exact_dedup": (901, clean_rows[0][1], "xx", "s1"),
        "near_dedup": (902, clean_rows[1][1] + " more", "xx", "s2"),
    }
    docs = documents(
        spark, [*clean_rows, *bad_row_by_stage.values(), *generate_edge_case_rows()]
    )
    stages = dict(corpus_pipeline.STAGES)
    with workspace(spark) as ws:
        for name, (bad_doc_id, *_) in bad_row_by_stage.items():
            input_df, docs = docs, ws.store(stages[name](spark, docs, "unused"))
            dropped_ids = {row[0] for row in bag(input_df) - bag(docs)}
            assert docs.dtypes == input_df.dtypes and bag(docs) <= bag(input_df)
            assert bad_doc_id in dropped_ids and dropped_ids.isdisjoint(range(100, 190))
        mixed_df = ws.store(stages["source_mixing"](spark, docs, "unused"))
        assert bag(mixed_df).keys() < bag(docs).keys() and max(
            bag(mixed_df).values()
        ) in (2, 3)
        packed_df = stages["packing"](spark, mixed_df, "unused")
        assert bag(packed_df.filter("piece = 0").select("doc_id")) == bag(
            mixed_df.select("doc_id")
        )
        assert_contiguous_packing(packed_df.collect(), 2048)


@pytest.mark.parametrize("count", [0, 1])
def test_run_reads_from_input_directory(spark, tmp_path, count):
    documents(spark, [(1, "some words", "xx")] * count).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == count


def test_run_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch):
    def list_scratch_tables() -> set[Path]:
        return {
            file.parent for file in Path(scratch_root(spark)).rglob("part-*.parquet")
        }

    def copy_stage(_spark, docs, _data_dir):
        table_counts.append(len(list_scratch_tables() - initial_tables))
        return store_result(docs)

    def failing_stage(_spark, docs, _data_dir):
        store_result(docs)
        raise OSError("cluster lost")

    documents(spark, [(1, "some words")]).write.parquet(f"{tmp_path}/documents.parquet")
    initial_tables = list_scratch_tables()
    table_counts = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", copy_stage), ("fail", failing_stage)]
    )
    with pytest.raises(OSError, match="cluster lost"):
        corpus_pipeline.run(spark, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert (
        table_counts == [0, 0, 1, 1, 1]
        and len(list_scratch_tables() - initial_tables) == 1
    )
