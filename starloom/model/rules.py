"""Validation rules for the raw tables. Tables without rules accept every row."""

from collections.abc import Mapping, Sequence

from starloom.model.tables import ORDER_DETAILS, ORDER_HEADER, PRODUCT, RETURNED_ITEM
from starloom.operators.rules import (
    ForeignKeyRule,
    Rule,
    UniqueRule,
    build_rules_from_config,
)
from starloom.sources.tables import Table

RuleSet = Mapping[str, Mapping[str, Sequence[str]]]
"""JSON-serializable mapping of table label to rule type to column names."""

LINE_MEASURES = ("quantity", "unit_cost", "unit_price", "unit_sale_price")

# The columns to validate in each table, grouped by rule type.
STANDARD_RULES: RuleSet = {
    "ORDER_HEADER": {
        "PK": ["order_number"],
        "NotNull": ["retailer_name"],
        "DATE": ["order_date"],
    },
    # An active product passes only if discontinued_date holds a sentinel value.
    "PRODUCT": {
        "PK": ["product_number"],
        "DATE": ["introduction_date", "discontinued_date"],
    },
    "ORDER_DETAILS": {
        "PK": ["order_detail_code"],
        "FK": ["order_number"],
        "NotNullOrZeroOrNegative": LINE_MEASURES,
    },
    "RETURNED_ITEM": {"PK": ["return_code"], "FK": ["order_detail_code"]},
    "INVENTORY_LEVELS": {"FK": ["product_number"], "NotNull": ["inventory_year"]},
}

# Delivered product files omit discontinued_date, or leave it empty, for active products.
DELIVERY_RULES: RuleSet = {
    **STANDARD_RULES,
    "PRODUCT": {"PK": ["product_number"], "DATE": ["introduction_date"]},
}


def get_rules(table: Table, rule_set: RuleSet = STANDARD_RULES) -> list[Rule]:
    """Return a table's validation rules in evaluation order."""
    return build_rules_from_config(rule_set.get(table.label, {}), table.schema)


LINE_RULES = get_rules(ORDER_DETAILS)
HEADER_RULES = get_rules(ORDER_HEADER)
PRODUCT_RULES = get_rules(PRODUCT)
RETURN_RULES = get_rules(RETURNED_ITEM)

# Order-line rules that also check uniqueness and referential integrity within each snapshot.
STRICT_LINE_RULES = (
    Rule("null_key", "order_detail_code IS NOT NULL"),
    UniqueRule("duplicate_key", ("data_date", "order_detail_code")),
    ForeignKeyRule("unknown_order", ("data_date", "order_number"), ORDER_HEADER.name),
    ForeignKeyRule("unknown_product", ("data_date", "product_number"), PRODUCT.name),
    *(Rule(measure, f"{measure} > 0") for measure in LINE_MEASURES),
)
