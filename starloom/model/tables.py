"""Raw table definitions. Each table accumulates daily full snapshots, identified by data_date.

Where present, row_id is a unique ingestion sequence number that breaks ties between duplicates.
"""

from dataclasses import replace

from starloom.operators.conform import Field
from starloom.sources.tables import Table

MONEY = "decimal(18,2)"

ORDER_HEADER = Table(
    name="order_header",
    label="ORDER_HEADER",
    key="order_number",
    schema={
        "row_id": "bigint",
        "order_number": "bigint",
        "retailer_name": "string",
        "retailer_site_code": "bigint",
        "branch_code": "bigint",
        "order_method_code": "bigint",
        "order_date": "string",
        "order_close_date": "date",
        "data_date": "date",
    },
    converted={"order_date": "date"},
)
PRODUCT = Table(
    name="product_master",
    label="PRODUCT",
    key="product_number",
    schema={
        "row_id": "bigint",
        "product_number": "bigint",
        "base_product_number": "bigint",
        "product_color_code": "bigint",
        "product_size_code": "bigint",
        "product_brand_code": "bigint",
        "production_cost": "decimal(19,2)",
        "introduction_date": "date",
        "discontinued_date": "date",
        "data_date": "date",
    },
)
ORDER_DETAILS = Table(
    name="order_details",
    label="ORDER_DETAILS",
    key="order_detail_code",
    schema={
        "row_id": "bigint",
        "order_detail_code": "bigint",
        "order_number": "bigint",
        "product_number": "bigint",
        "ship_date": "date",
        "quantity": "int",
        "unit_cost": MONEY,
        "unit_price": MONEY,
        "unit_sale_price": MONEY,
        "data_date": "date",
    },
)
RETURNED_ITEM = Table(
    name="returned_item",
    label="RETURNED_ITEM",
    key="return_code",
    schema={
        "return_code": "bigint",
        "order_detail_code": "bigint",
        "return_date": "date",
        "return_reason_code": "bigint",
        "return_quantity": "int",
        "data_date": "date",
    },
)
INVENTORY_LEVELS = Table(
    name="inventory_levels",
    label="INVENTORY_LEVELS",
    key="product_number",
    schema={
        "inventory_year": "int",
        "inventory_month": "int",
        "warehouse_branch_code": "bigint",
        "product_number": "bigint",
        "opening_units": "int",
        "received_units": "int",
        "shipped_units": "int",
        "closing_units": "int",
        "data_date": "date",
    },
)
BRANCH = Table(
    name="branch_office",
    label="BRANCH",
    key="branch_code",
    schema={
        "branch_code": "string",
        "address1": "string",
        "address1_mb": "string",
        "address2": "string",
        "address2_mb": "string",
        "city": "string",
        "city_mb": "string",
        "prov_state": "string",
        "prov_state_mb": "string",
        "postal_zone": "string",
        "country_code": "string",
        "organization_code": "string",
        "warehouse_branch_code": "string",
        "data_date": "date",
    },
)
WAREHOUSE = Table(
    name="warehouse_lookup",
    label="WAREHOUSE",
    key="branch_code",
    schema={
        "row_id": "bigint",
        "branch_code": "bigint",
        "address1": "string",
        "city": "string",
        "postal_zone": "string",
        "country_code": "bigint",
        "warehouse_branch_code": "bigint",
        "data_date": "date",
    },
)
RETAILER = Table(
    name="retailer_lookup",
    label="RETAILER",
    key="retailer_site_code",
    schema={
        "row_id": "bigint",
        "retailer_site_code": "bigint",
        "retailer_name": "string",
        "retailer_contact_code": "bigint",
        "data_date": "date",
    },
)
PRODUCT_NAME = Table(
    name="product_name_lookup",
    label="PRODUCT_NAME_LOOKUP",
    key="product_number",
    schema={
        "row_id": "bigint",
        "product_number": "bigint",
        "product_name": "string",
        "product_description": "string",
        "data_date": "date",
    },
)
CODE_LOOKUP = Table(
    name="code_lookup",
    label="CODE_LOOKUP",
    key="lookup_code",
    schema={
        "row_id": "bigint",
        "lookup_name": "string",
        "lookup_code": "bigint",
        "lookup_text": "string",
        "country_id": "string",
        "data_date": "date",
    },
    partition_by=("lookup_name",),
)

DATABASE_TABLES = (
    ORDER_HEADER,
    PRODUCT,
    ORDER_DETAILS,
    RETURNED_ITEM,
    INVENTORY_LEVELS,
    BRANCH,
)
LOOKUP_TABLES = (WAREHOUSE, RETAILER, PRODUCT_NAME, CODE_LOOKUP)
RAW_TABLES = DATABASE_TABLES + LOOKUP_TABLES

# (child, parent) pairs. The child's foreign key has the same name as the parent's key column.
TABLE_RELATIONSHIPS = [
    (ORDER_DETAILS, ORDER_HEADER),
    (ORDER_DETAILS, PRODUCT),
    (RETURNED_ITEM, ORDER_DETAILS),
    (INVENTORY_LEVELS, PRODUCT),
    (ORDER_HEADER, RETAILER),
    (ORDER_HEADER, WAREHOUSE),
]

# For each code list delivered as a separate file, maps code_lookup columns to header names.
CODE_LIST_HEADERS = {
    "COUNTRY": {"lookup_code": "country_code", "lookup_text": "country_name"},
    "ORDER_METHOD": {
        "lookup_code": "order_method_code",
        "lookup_text": "order_method_en",
    },
    "RETURN_REASON": {
        "lookup_code": "return_reason_code",
        "lookup_text": "reason_description_en",
    },
}

# Maps a delivered file's name prefix to its target table.
TABLE_BY_FILE_LABEL = {
    **{table.label: table for table in RAW_TABLES if table is not CODE_LOOKUP},
    **dict.fromkeys(CODE_LIST_HEADERS, CODE_LOOKUP),
}

# Lineage columns for ingested rows. extra_fields holds undeclared columns as a JSON object.
LINEAGE_SCHEMA = {
    "source_id": "string",
    "file_path": "string",
    "record_no": "bigint",
    "extra_fields": "string",
}

# Delivered files stored as a table, one row per file.
LANDING_FILES = Table(
    name="landing_files",
    label="LANDING_FILES",
    key="file_path",
    schema={
        "file_path": "string",
        "folder": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
)
EXTRA_LANDING_FILES = replace(
    LANDING_FILES, name="landing_extra", label="LANDING_EXTRA"
)

# Target types and length limits for the branch extract, which arrives as strings.
BRANCH_FIELDS = (
    Field("branch_code", "bigint", required=True),
    Field("address", source="address1", max_length=100),
    Field("city", max_length=50),
    Field("postal_code", source="postal_zone", max_length=100),
    Field("country_code", "bigint"),
    Field("warehouse_branch_code", "bigint"),
)
