"""Ingest a DataFrame of source files through the raw layer into the staging layer."""

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.naming import get_extract_name
from starloom.functions.sql import to_columns, literal
from starloom.model.rules import DELIVERY_RULES, RuleSet
from starloom.plans import deliveries
from starloom.plans.assembly import assemble_landed_files
from starloom.plans.landing import DATABASE_SOURCE, LOOKUP_SOURCE, land_files
from starloom.plans.staging import stage_raw_files
from starloom.sources.folders import spread
from starloom.sources.scratch import materialize

WRONG_FIELD_COUNT = "WRONG WIDTH"


def stage_deliveries(
    files_df: DataFrame,
    output_folder: str,
    run_time: datetime,
    rule_set: RuleSet = DELIVERY_RULES,
) -> DataFrame:
    """Land, assemble and stage the extracts and the lookup files listed in the manifest.

    Writes the raw, Integration and Rejected layers to `output_folder`, which must be new. Returns
    the row_count per table_name and `outcome`; the counts sum to the number of records in those
    files. Files with no target table have a null table_name.
    """
    spark = files_df.sparkSession
    raw_folder = f"{output_folder}/raw"
    run_time_sql = literal(run_time)
    extract_ledger_df = land_files(
        spread(deliveries.extracts(files_df)), raw_folder, DATABASE_SOURCE, run_time_sql
    )
    lookup_ledger_df = land_files(
        deliveries.filter_manifest_lookup_files(files_df, files_df),
        raw_folder,
        LOOKUP_SOURCE,
        run_time_sql,
    )
    ledger_df = materialize(
        extract_ledger_df.union(lookup_ledger_df), f"{output_folder}/ledger"
    )
    unusable_df = assemble_landed_files(spark, raw_folder, run_time, arrivals=files_df)
    staged_counts_df = stage_raw_files(
        spark,
        raw_folder,
        f"{output_folder}/Integration",
        f"{output_folder}/Rejected",
        rule_set,
    )
    malformed_counts_df = ledger_df.filter("malformed_rows > 0").selectExpr(
        deliveries.target_table_expr(get_extract_name("file_path")),
        literal(WRONG_FIELD_COUNT),
        "malformed_rows",
    )
    return (
        staged_counts_df.drop("data_date")
        .union(unusable_df.selectExpr("table_name", "outcome", "1"))
        .union(malformed_counts_df)
        .groupBy(
            *to_columns(
                "table_name", f"{literal(run_time.date())} AS data_date", "outcome"
            )
        )
        .agg(*to_columns("sum(row_count) AS row_count"))
    )
