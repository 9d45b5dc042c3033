"""Load the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starloom.model.dimensions import DIM_PRODUCT, DIM_PRODUCT_NAME, PRODUCT_NAME_LOOKUP
from starloom.model.rules import STANDARD_RULES, RuleSet, get_rules
from starloom.model.tables import PRODUCT
from starloom.operators.drops import filter_by_dates
from starloom.operators.rules import (
    REJECT_REASON_COLUMN,
    split_rejects,
    tag_rejects,
    tag_duplicates,
)
from starloom.operators.skew import salted_join
from starloom.plans.lookups import catch_up_lookup
from starloom.plans.warehouse import LoadInput, Warehouse, to_quarantine_records
from starloom.sources.audit import Run, new_run_id
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table


def load_products(
    warehouse: Warehouse,
    staging_folder: str,
    run: Run,
    rule_set: RuleSet = STANDARD_RULES,
    **options,
) -> dict | None:
    """Load the product name dimension up to the load date, then upsert that date's products.

    `options` are passed to `Warehouse.load`. Returns the audit entry, or None if the load date has
    no snapshot.
    """

    def validate_snapshot(_scratch_folder: str) -> LoadInput | None:
        snapshot_df = filter_by_dates(
            read_table(warehouse.spark, staging_folder, PRODUCT), run.load_date
        )
        if snapshot_df.isEmpty():
            return None
        catch_up_lookup(
            warehouse, staging_folder, PRODUCT_NAME_LOOKUP, run.load_date, run.run_id
        )
        return screen_products(
            snapshot_df, warehouse.stored(DIM_PRODUCT_NAME).read(), rule_set
        )

    return warehouse.load(DIM_PRODUCT, run, validate_snapshot, **options)


def catch_up_products(warehouse: Warehouse, staging_folder: str, job_name: str) -> None:
    """Load all pending product snapshots in date order and quarantine late-arriving rows."""
    products_df = read_table(warehouse.spark, staging_folder, PRODUCT)
    run_id = new_run_id()
    for day in warehouse.sort_arrivals(
        DIM_PRODUCT, products_df, PRODUCT, job_name, run_id
    ):
        load_products(warehouse, staging_folder, Run(job_name, day, run_id))


def screen_products(
    snapshot_df: DataFrame, names: DataFrame, rule_set: RuleSet
) -> LoadInput:
    """Keep a snapshot's last valid row per product, join its name and reject overlong names."""
    tagged_df = tag_duplicates(
        tag_rejects(snapshot_df, get_rules(PRODUCT, rule_set)), DIM_PRODUCT.keys
    )
    name_lookup_df = names.select("product_number", "product_name")
    joined_df = salted_join(
        tagged_df, name_lookup_df, DIM_PRODUCT.keys, "left", snapshot_df
    )
    retagged_df = tag_rejects(
        joined_df.withColumnRenamed(REJECT_REASON_COLUMN, "_earlier"),
        DIM_PRODUCT.source_rules,
    )
    validated_df = materialize(
        retagged_df.withColumn(
            REJECT_REASON_COLUMN, coalesce("_earlier", REJECT_REASON_COLUMN)
        ).drop("_earlier")
    )
    return LoadInput(
        split_rejects(validated_df).accepted,
        to_quarantine_records(validated_df, PRODUCT),
        validated_df,
    )
