"""Dimension definitions and the source mappings for lookup dimensions."""

from dataclasses import dataclass
from datetime import date

from starloom.model import tables
from starloom.model.tables import MONEY
from starloom.operators.dimension import Attribute, Dimension, ColumnRole
from starloom.sources.tables import Table

# The source_id values that identify a dimension row's source system.
SOURCE_LOOKUP_FILE = "LKP_FILE"
SOURCE_DATABASE = "INTERNAL DB"
SOURCE_ORDERS = "ORDER"

# Sentinel values that legacy loads and the source system write instead of null.
OPEN_DATE_SENTINEL = date(1900, 1, 1)
UNKNOWN_QUANTITY = -999_999

DIM_ORDER = Dimension(
    name="TBL_DIM_ORDER",
    surrogate_key="order_key",
    attributes=(
        Attribute("order_detail_code", "bigint", ColumnRole.KEY),
        Attribute("order_number", "bigint", ColumnRole.KEY),
        Attribute("branch_code", "bigint", ColumnRole.TRACKED),
        Attribute("warehouse_branch_code", "bigint", ColumnRole.TRACKED),
        Attribute("country_code", "bigint", ColumnRole.TRACKED),
        Attribute("warehouse_city", "string", ColumnRole.TRACKED, null_marker=""),
        Attribute("ship_date", "date", ColumnRole.OVERWRITE),
        Attribute("quantity", "int", ColumnRole.TRACKED, null_marker=UNKNOWN_QUANTITY),
        Attribute("unit_cost", MONEY, ColumnRole.TRACKED),
        Attribute("unit_price", MONEY, ColumnRole.TRACKED),
        Attribute("unit_sale_price", MONEY, ColumnRole.TRACKED),
        Attribute("order_date", "date", ColumnRole.OVERWRITE),
        Attribute(
            "order_close_date",
            "date",
            ColumnRole.TRACKED,
            null_marker=OPEN_DATE_SENTINEL,
        ),
    ),
    source_id=SOURCE_ORDERS,
)
DIM_PRODUCT = Dimension(
    name="TBL_DIM_PRODUCT",
    surrogate_key="product_key",
    attributes=(
        Attribute("product_number", "bigint", ColumnRole.KEY),
        Attribute("product_name", "string", ColumnRole.OVERWRITE, max_length=50),
        Attribute("base_product_number", "bigint", ColumnRole.OVERWRITE),
        Attribute("product_color_code", "bigint", ColumnRole.OVERWRITE),
        Attribute("product_size_code", "bigint", ColumnRole.OVERWRITE),
        Attribute("product_brand_code", "bigint", ColumnRole.OVERWRITE),
        Attribute("production_cost", "decimal(19,2)", ColumnRole.OVERWRITE),
        Attribute("introduction_date", "date", ColumnRole.OVERWRITE),
        Attribute("discontinued_date", "date", ColumnRole.OVERWRITE),
    ),
    source_id=SOURCE_DATABASE,
    restamp_source=True,
)
DIM_PRODUCT_NAME = Dimension(
    name="TBL_DIM_PRODUCT_NAME_LKP",
    surrogate_key="product_name_key",
    attributes=(
        Attribute("product_number", "bigint", ColumnRole.KEY),
        Attribute("product_name", "string", ColumnRole.OVERWRITE, max_length=255),
        Attribute(
            "product_description", "string", ColumnRole.OVERWRITE, max_length=255
        ),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)
DIM_RETAILER = Dimension(
    name="TBL_DIM_RETAILER_LKP",
    surrogate_key="retailer_key",
    attributes=(
        Attribute("retailer_name", "string", ColumnRole.INSERT_ONLY, max_length=50),
        Attribute("retailer_site_code", "bigint", ColumnRole.KEY),
        Attribute("retailer_contact_code", "bigint", ColumnRole.OVERWRITE),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)
DIM_WAREHOUSE = Dimension(
    name="TBL_DIM_WAREHOUSE_LKP",
    surrogate_key="warehouse_key",
    attributes=(
        Attribute("branch_code", "bigint", ColumnRole.KEY),
        Attribute(
            "address", "string", ColumnRole.OVERWRITE, source="address1", max_length=100
        ),
        Attribute("city", "string", ColumnRole.OVERWRITE, max_length=50),
        Attribute(
            "postal_code",
            "string",
            ColumnRole.OVERWRITE,
            source="postal_zone",
            max_length=100,
        ),
        Attribute("country_code", "bigint", ColumnRole.OVERWRITE),
        Attribute("warehouse_branch_code", "bigint", ColumnRole.INSERT_ONLY),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)
DIM_COUNTRY = Dimension(
    name="TBL_DIM_COUNTRY_LKP",
    surrogate_key="country_key",
    attributes=(
        Attribute("country_code", "bigint", ColumnRole.KEY, source="lookup_code"),
        Attribute("country_id", "string", ColumnRole.OVERWRITE, max_length=100),
        Attribute(
            "country_name",
            "string",
            ColumnRole.OVERWRITE,
            source="lookup_text",
            max_length=100,
        ),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)
DIM_RETURN_REASON = Dimension(
    name="TBL_DIM_RETURN_REASON_LKP",
    surrogate_key="return_reason_key",
    attributes=(
        Attribute("return_reason_code", "bigint", ColumnRole.KEY, source="lookup_code"),
        Attribute(
            "return_reason_desc",
            "string",
            ColumnRole.OVERWRITE,
            source="lookup_text",
            max_length=255,
        ),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)
DIM_ORDER_METHOD = Dimension(
    name="TBL_DIM_ORDER_METHOD_LKP",
    surrogate_key="method_key",
    attributes=(
        Attribute("method_code", "bigint", ColumnRole.KEY, source="lookup_code"),
        Attribute("method_name", "string", ColumnRole.OVERWRITE, source="lookup_text"),
    ),
    source_id=SOURCE_LOOKUP_FILE,
)

# The order dimension as a plain table, used to import an existing dimension.
ORDER_HISTORY = Table(
    "dim_order", DIM_ORDER.name, DIM_ORDER.surrogate_key, DIM_ORDER.schema
)


@dataclass(frozen=True)
class Lookup:
    """A lookup dimension loaded from the rows of `table` that match the `where` predicate."""

    dimension: Dimension
    table: Table
    where: str = "true"


WAREHOUSE_LOOKUP = Lookup(DIM_WAREHOUSE, tables.WAREHOUSE)
RETAILER_LOOKUP = Lookup(DIM_RETAILER, tables.RETAILER)
PRODUCT_NAME_LOOKUP = Lookup(DIM_PRODUCT_NAME, tables.PRODUCT_NAME)
COUNTRY_LOOKUP = Lookup(DIM_COUNTRY, tables.CODE_LOOKUP, "lookup_name = 'COUNTRY'")
RETURN_REASON_LOOKUP = Lookup(
    DIM_RETURN_REASON, tables.CODE_LOOKUP, "lookup_name = 'RETURN_REASON'"
)
ORDER_METHOD_LOOKUP = Lookup(
    DIM_ORDER_METHOD, tables.CODE_LOOKUP, "lookup_name = 'ORDER_METHOD'"
)
LOOKUPS = (
    WAREHOUSE_LOOKUP,
    RETAILER_LOOKUP,
    PRODUCT_NAME_LOOKUP,
    COUNTRY_LOOKUP,
    RETURN_REASON_LOOKUP,
    ORDER_METHOD_LOOKUP,
)
DIMENSIONS = (DIM_ORDER, DIM_PRODUCT, *(lookup.dimension for lookup in LOOKUPS))


def build_code_list_lookup(
    source: Table,
    target_name: str,
    code: str,
    text: str,
    list_column: str | None = None,
) -> Lookup:
    """Build a lookup dimension from any table of codes and names.

    Pass `list_column` if the table holds multiple code lists. That column becomes part of the
    business key, so a single load maintains any number of lists independently.
    """
    keys = [list_column, code] if list_column else [code]
    attributes = [Attribute(key, source.schema[key], ColumnRole.KEY) for key in keys]
    attributes.append(Attribute(text, "string", ColumnRole.OVERWRITE))
    return Lookup(
        Dimension(target_name, "lookup_key", tuple(attributes), SOURCE_DATABASE), source
    )
