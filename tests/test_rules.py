"""Tests for validation rules and schema conformance."""

from decimal import Decimal

import pytest

from starloom.model.rules import HEADER_RULES, LINE_RULES
from starloom.model.tables import ORDER_DETAILS, ORDER_HEADER
from starloom.operators import rules
from starloom.operators.conform import Field, conform
from tests.support import bag, make_df, header, line


def get_reject_reasons(tagged_df):
    return [row.reject_reason for row in tagged_df.orderBy("row_id").collect()]


def test_last_failing_rule_sets_reject_reason(spark):
    lines = [
        line(1, 1),
        line(2, None),
        line(3, None, order_number=None),
        line(4, None, quantity=0, unit_price=Decimal(-1)),
        line(5, 1, quantity=None),
    ]
    assert get_reject_reasons(
        rules.tag_rejects(make_df(spark, ORDER_DETAILS.schema, lines), LINE_RULES)
    ) == [
        None,
        "PK ORDER_DETAIL_CODE is NULL",
        "FK ORDER_NUMBER is NULL",
        "UNIT_PRICE is NULL/<=0",
        "QUANTITY is NULL/<=0",
    ]


def test_rejects_empty_strings_and_invalid_dates(spark):
    rows = [
        header(1, retailer_name=" "),
        header(2, retailer_name=""),
        header(3, order_date="2024"),
    ]
    tagged_df = rules.tag_rejects(
        make_df(spark, ORDER_HEADER.schema, rows), HEADER_RULES
    )
    assert get_reject_reasons(tagged_df) == [
        None,
        "RETAILER_NAME is NULL",
        "DATE ORDER_DATE invalid/NULL",
    ]


def test_rule_types_apply_in_fixed_order():
    configured_rules = rules.build_rules_from_config(
        {"NotNull": ["B"], "PK": ["a"]}, {"a": "int", "b": "int"}
    )
    assert [rule.reason for rule in configured_rules] == ["PK A is NULL", "B is NULL"]


@pytest.mark.parametrize("config", [{"Pk": ["a"]}, {"PK": ["missing"]}])
def test_unknown_rule_type_or_column_raises_error(config):
    with pytest.raises(ValueError, match="unknown"):
        rules.build_rules_from_config(config, {"a": "int"})


def test_empty_rule_list_accepts_all_rows(spark):
    df = make_df(spark, "a int", [(None,)])
    accepted_df, rejected_df = rules.split_rejects(rules.tag_rejects(df, []))
    assert (accepted_df.collect(), rejected_df.collect()) == ([(None,)], [])
    assert rejected_df.dtypes == [("a", "int"), ("reject_reason", "string")]


def test_marks_one_row_valid_per_non_null_primary_key(spark, either_size):
    keys_df = make_df(spark, "k int", [(1,)] * 20 + [(None,)] * 9 + [(2,)])
    expected = {(1, True): 1, (1, False): 19, (None, False): 9, (2, True): 1}
    assert bag(rules.mark_primary_key(keys_df, ["k"])) == expected


def test_foreign_key_check_does_not_fan_out_or_match_nulls(spark, either_size):
    child_df = make_df(spark, "k int", [(1,)] * 10 + [(9,), (None,)])
    parent_df = make_df(spark, "k bigint", [(1,), (1,), (None,)])
    marked_df = rules.mark_foreign_key(child_df, parent_df, ["k"])
    assert bag(marked_df) == {(1, True): 10, (9, False): 1, (None, False): 1}


def test_all_failed_rules_are_listed(spark):
    df = make_df(spark, "row_id int, k int", [(1, -7), (2, -7), (3, None), (4, 1)])
    checks = [
        rules.UniqueRule("twice", ["k"]),
        rules.Rule("sign", "k > 0"),
        rules.ForeignKeyRule("orphan", ["k"], "parents"),
    ]
    result_df = rules.add_failed_rules(
        df, checks, {"parents": make_df(spark, "k int", [(1,)])}
    )
    actual = [row.failed_rules for row in result_df.orderBy("row_id").collect()]
    assert actual == ["twice,sign,orphan", "sign,orphan", "sign,orphan", None]


def test_unique_keys_are_enforced(spark):
    rules.require_unique_keys(make_df(spark, "k int", [(1,), (2,)]), ["k"])
    with pytest.raises(rules.BadKeysError, match="null in 2 rows; 1 keys repeat"):
        rules.require_unique_keys(
            make_df(spark, "k int", [(1,), (1,), (None,), (None,)]), ["k"]
        )


def test_conform_rejects_instead_of_truncating(spark):
    raw_rows = [
        (" 007 ", "007", ""),
        ("", "\U0001f600" * 3, None),
        ("B-1", "long", "1.5"),
    ]
    fields = [
        Field("code", "bigint", required=True),
        Field("postal", source="zone", max_length=3),
        Field("size", "int"),
    ]
    df = make_df(spark, "code string, zone string, size string", raw_rows)
    assert conform(df, fields).collect() == [
        (7, "007", None, None),
        (None, "\U0001f600" * 3, None, "code"),
        (None, "long", None, "code,postal,size"),
    ]
