"""Helpers for building and parsing timestamped file names."""

import re
from datetime import date, datetime

TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
TIMESTAMP_SUFFIX_PATTERN = r"r'_([0-9]{14})\z'"


def extract_name(table_name: str, run_time: datetime) -> str:
    """The name of a table's extract, such as PRODUCT_20250308090000.csv. Not a SQL expression."""
    return f"{table_name}_{run_time:{TIMESTAMP_FORMAT}}.csv"


def build_extract_glob(table_name: str) -> str:
    """Build a table's extract glob. The digit keeps PRODUCT from matching PRODUCT_NAME_LOOKUP."""
    return f"{table_name}_[0-9]*.csv"


def is_extracted_before(file_name: str, day: date) -> bool:
    """Check whether the timestamp in an extract's name is before `day`. Not a SQL expression."""
    date_match = re.search(r"_([0-9]{8})[0-9]{6}\.csv$", file_name)
    return date_match is not None and date_match[1] < f"{day:%Y%m%d}"


def is_in_csv_folder(file_path: str) -> str:
    """Check whether a path is a part or metadata file in a Spark-style .csv output directory."""
    return rf"({file_path} RLIKE r'\.csv/(?:part-|[._])[^/]*\z')"


def get_extract_name(file_path: str) -> str:
    """Return the file name, or the directory name for a file in a multi-part extract."""
    return f"split_part({file_path}, '/', IF({is_in_csv_folder(file_path)}, -2, -1))"


def get_stem(file_name: str) -> str:
    """Return the file name up to its first dot."""
    return f"substring_index({file_name}, '.', 1)"


def get_file_timestamp(file_name: str) -> str:
    """Return the stem's 14-digit timestamp suffix, or null if there is none."""
    return (
        f"nullif(regexp_extract({get_stem(file_name)}, {TIMESTAMP_SUFFIX_PATTERN}), '')"
    )


def get_table_name(file_name: str) -> str:
    """Return the stem without its timestamp suffix."""
    return f"regexp_replace({get_stem(file_name)}, {TIMESTAMP_SUFFIX_PATTERN}, '')"


def strip_last_suffix(file_name: str) -> str:
    """Remove the last underscore, if any, and everything after it."""
    return rf"regexp_replace({file_name}, r'_[^_]*\z', '')"


def landed_name(file_name: str, timestamp: str) -> str:
    """Build a delivered file's raw-layer name from its stem and ingestion timestamp."""
    return f"concat({get_stem(file_name)}, '_', translate({_format_timestamp(timestamp)}, '-: ', ''), '.csv')"


def format_lineage_timestamp(timestamp: str) -> str:
    """A UTC time without zone as ISO text, such as 2025-03-11T09:00:00Z."""
    return f"concat(replace({_format_timestamp(timestamp)}, ' ', 'T'), 'Z')"


def _format_timestamp(timestamp: str) -> str:
    # Avoid date_format: it uses the session time zone and shifts times that fall in a DST gap.
    return f"left(CAST({timestamp} AS string), 19)"
