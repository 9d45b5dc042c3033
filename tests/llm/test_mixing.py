"""Test source mixing targets and the invariants of pivotal rounding."""

from collections import defaultdict

import pytest

from starloom.llm import queries
from starloom.llm.mixing import mix_sources, plan_mix
from tests.llm.support import documents, generate_edge_case_rows
from tests.support import bag


def validate_and_get_targets(plan: list) -> dict:
    """Assert the mixing plan's invariants and return the target size for each source."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        size = sum(row.size for row in rows)
        target = rows[0].target
        assert {(row.source_size, row.target) for row in rows} == {(size, target)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1e-6
        )
        rate = target / size if size else 0
        assert all(
            abs(r.copies - rate) < 1 and r.taken == r.copies * r.size for r in rows
        )
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 70, "é": 820, None: 100}
    rows = [
        (i, "w " * size, None, source) for i, (source, size) in enumerate(sizes.items())
    ]
    targets = validate_and_get_targets(
        plan_mix(documents(spark, rows), (5, 2, 1)).collect()
    )
    assert targets == pytest.approx({"B": 30, "a": 210, "é": 460, None: 300})


def test_named_source_weights_with_reduced_budget(spark):
    rows = [(i, "w " * 10, None, (None, "b", "c")[i % 3]) for i in range(60)]
    plan = plan_mix(documents(spark, rows), {None: 2, "b": 1}, budget=0.5).collect()
    assert validate_and_get_targets(plan) == pytest.approx(
        {None: 200, "b": 100, "c": 0}
    )


def test_deep_rounding_tree_meets_target_without_size_bias(spark):
    rows = [(i, "w " * (1, 7, 60)[i % 3], None, "hot") for i in range(9000)]
    plan = plan_mix(documents(spark, rows), (1,), budget=1.3).collect()
    validate_and_get_targets(plan)
    for size in (1, 7, 60):
        assert sum(r.copies for r in plan if r.size == size) / 3000 == pytest.approx(
            1.3, abs=0.03
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, either_size):
    rows = [(i, "w " * (i % 17), None, f"s{i % 4}") for i in range(600)] + [
        (7, "a b", None, "s1")
    ] * 300
    plan = bag(plan_mix(documents(spark, rows, 1), (5, 2, 1)))
    assert bag(plan_mix(documents(spark, rows[::-1], 7), (5, 2, 1))) == plan
    assert bag(plan_mix(documents(spark, rows), (5, 2, 1), seed=1)) != plan


@pytest.mark.parametrize(
    "rows",
    [generate_edge_case_rows(), [(1, None), (2, " ")], []],
    ids=["odd", "blank", "empty"],
)
def test_edge_case_rows(spark, rows):
    docs = documents(
        spark, [(i, text, None, None if i is None else f"s{i % 2}") for i, text in rows]
    )
    plan = plan_mix(docs, (5, 2, 1)).collect()
    validate_and_get_targets(plan)
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in rows
    ]
    assert bag(row[:2] for row in plan) == bag(expected_sizes)
    mixed_df = mix_sources(docs, (5, 2, 1))
    assert mixed_df.dtypes == docs.dtypes and bag(mixed_df).keys() <= bag(docs).keys()
    assert bag(mixed_df.select("doc_id")) == bag(
        row[:1] for row in plan for _ in range(row.copies)
    )


def test_report_on_sample_corpus(spark, medium_tables):
    plan = queries.source_mix(spark, medium_tables).collect()
    assert sum(validate_and_get_targets(plan).values()) == pytest.approx(
        sum(row.size for row in plan)
    )
