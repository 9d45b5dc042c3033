r"""Parse delimited files stored as DataFrame rows, each with its own header and dialect.

Spark's CSV source requires all files in a scan to share one delimiter and column order. Here `files`
has one row per file, with file_text, delimiter and escape (a backslash, or a quote for doubled
quotes), and any mix of dialects is parsed in a single pass inside the JVM.

Lines end in LF or CRLF, empty lines are skipped, and the first record is the header. A field that
starts with a double quote extends to the closing quote and may contain delimiters and newlines;
within it, the escape character escapes a quote or itself. A record is well formed if it has the same
number of fields as its header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.parsing import parse_as
from starloom.functions.sql import array_literal, to_columns, literal

# All quantifiers are possessive, so long fields cannot overflow the regex engine's stack.
QUOTED_WITH_BACKSLASHES = r'"(?:[^"\\]++|\\.)*+"'
QUOTED_WITH_DOUBLING = r'"(?:[^"]++|"")*+"'
INFERABLE_TYPES = ("bigint", "double", "date")


def records(files: DataFrame, passthrough: Sequence[str] = ("file_path",)) -> DataFrame:
    """Return one row per record: `passthrough` columns, `record`, `fields` and is_well_formed."""
    return _explode_records(_split_header_and_body(files), passthrough)


def parse_by_header(
    files: DataFrame,
    columns: Sequence[str],
    passthrough: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Like `records`, but extract `columns` as strings by matching each file's header.

    Matching is case-insensitive and uses the first occurrence of a duplicate name. Empty and
    missing fields become null.
    """
    lowercase_header = "transform(header, name -> lower(name))"
    index_exprs = [
        f"int(array_position({lowercase_header}, {literal(c.lower())})) - 1 AS _at_{c}"
        for c in columns
    ]
    indexed_df = _split_header_and_body(files).selectExpr("*", *index_exprs)
    return _explode_records(
        indexed_df, [*passthrough, *(f"_at_{c}" for c in columns)]
    ).selectExpr(
        *passthrough,
        "record_number",
        "record",
        "is_well_formed",
        *(f"nullif(get(fields, _at_{c}), '') AS {c}" for c in columns),
    )


def extract_raw_records(
    files: DataFrame, passthrough: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the `passthrough` columns and each unparsed `record`, starting with the header."""
    return files.selectExpr(*passthrough, f"explode({_raw_records_expr()}) AS record")


def with_fields(records_df: DataFrame) -> DataFrame:
    """Parse each `record` string into a new `fields` array column."""
    with_pattern_df = records_df.selectExpr(
        "*", f"{_delimited_field_pattern()} AS _field"
    )
    return with_pattern_df.selectExpr(
        *records_df.columns, f"explode(array({_parse_fields('record')})) AS fields"
    )


def to_csv_line(array_expr: str) -> str:
    """Build SQL that formats a string array as a quoted CSV line with backslash escapes."""
    escaped = r"""replace(replace(value, '\\', '\\\\'), '"', '\\"')"""
    return f"""concat('"', array_join(transform({array_expr}, value -> {escaped}), '","'), '"')"""


def infer_types(files: DataFrame, by: str) -> DataFrame:
    """Count non-empty values per `by` group and column, and infer the first type that fits all."""
    # Prepend a null record to each file so that columns without values are also reported.
    records_df = _split_header_and_body(files).selectExpr(
        "*", "explode(array_prepend(_body, NULL)) AS record"
    )
    parsed_df = records_df.selectExpr(
        by, "header", f"explode(array({_parse_fields('record')})) AS fields"
    )
    values_df = parsed_df.filter(
        "fields IS NULL OR size(fields) = size(header)"
    ).selectExpr(
        by,
        "inline(arrays_zip(header, coalesce(fields, array()))) AS (column_name, value)",
    )
    when_clauses = " ".join(
        f"WHEN every({parse_as('value', sql_type)} IS NOT NULL) FILTER (WHERE value <> '')"
        f" THEN '{sql_type}'"
        for sql_type in INFERABLE_TYPES
    )
    return values_df.groupBy(by, "column_name").agg(
        *to_columns(
            "count_if(value <> '') AS filled_values",
            f"CASE {when_clauses} ELSE 'string' END AS inferred_type",
        )
    )


def detect_header_drift(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each comma-delimited file's header to `expected_columns` without parsing its body."""
    first_line = r"regexp_replace(substring_index(file_text, '\n', 1), r'\r\z', '')"
    expected_array = array_literal(expected_columns)
    headers = files.selectExpr("file_path", f"{first_line} AS line").selectExpr(
        "file_path",
        """IF(line = '', array(), split(replace(line, '"', ''), ',')) AS names""",
    )
    return headers.selectExpr(
        "file_path",
        f"""CASE WHEN size(names) = 0 THEN 'EMPTY'
                 WHEN names = {expected_array} THEN 'OK'
                 WHEN sort_array(names) = sort_array({expected_array}) THEN 'REORDERED'
                 ELSE 'CHANGED' END AS status""",
        f"array_join(array_except({expected_array}, names), ',') AS missing_columns",
        f"array_join(filter(names, n -> NOT array_contains({expected_array}, n)), ',') AS extra_columns",
    )


def _field_pattern() -> str:
    """Build SQL for the field regex: an optional quoted part, then text up to a delimiter or EOL."""
    quote_patterns = (
        f"{literal(QUOTED_WITH_DOUBLING)}, {literal(QUOTED_WITH_BACKSLASHES)}"
    )
    template = literal(r"(?s:%1$s)?+(?:[^%3$s\r\n]++|(?!%2$s|\r\n)[%3$s\r])*+")
    delimiter = _escape_regex("delimiter")
    first_char = _escape_regex("left(delimiter, 1)")
    return f"""format_string({template}, IF(escape = '"', {quote_patterns}), {delimiter}, {first_char})"""


def _delimited_field_pattern() -> str:
    return f"concat('(', {_field_pattern()}, ')', {_escape_regex('delimiter')})"


def _raw_records_expr() -> str:
    format_args = f"{_field_pattern()}, {_escape_regex('delimiter')}"
    record_pattern = rf"format_string(r'(?!\r?\n|\z)%1$s(?:%2$s%1$s)*+', {format_args})"
    return rf"regexp_extract_all(trim(LEADING '\uFEFF' FROM file_text), {record_pattern}, 0)"


def _split_header_and_body(files: DataFrame) -> DataFrame:
    """Add `header` (column names), `_body` (unparsed records) and `_field` (the field regex)."""
    # Exploding a one-element array evaluates the expression once and stops Spark from inlining it.
    split_df = files.selectExpr(
        "* EXCEPT (file_text)",
        f"{_delimited_field_pattern()} AS _field",
        f"explode(array({_raw_records_expr()})) AS _texts",
    )
    return split_df.selectExpr(
        "* EXCEPT (_texts)",
        f"{_parse_fields('get(_texts, 0)')} AS header",
        "slice(_texts, 2, size(_texts)) AS _body",
    )


def _explode_records(split_df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    with_width_df = split_df.selectExpr("*", "size(header) AS _width")
    records_df = with_width_df.selectExpr(
        "*", "posexplode_outer(_body) AS (_index, record)"
    )
    parsed_df = records_df.filter("record IS NOT NULL").selectExpr(
        "*", f"explode(array({_parse_fields('record')})) AS fields"
    )
    return parsed_df.selectExpr(
        *passthrough,
        "_index + 1 AS record_number",
        "record",
        "fields",
        "size(fields) = _width AS is_well_formed",
    )


def _parse_fields(record_expr: str) -> str:
    inner_text = "substr(field, 2, length(field) - 2)"
    unquoted = rf"""
        CASE WHEN NOT (startswith(field, '"') AND endswith(field, '"')) THEN field
             WHEN escape = '"' THEN replace({inner_text}, '""', '"')
             WHEN contains(field, '\\') THEN regexp_replace({inner_text}, r'\\(["\\])', '$1')
             ELSE {inner_text} END"""
    return f"transform(regexp_extract_all({record_expr} || delimiter, _field), field -> {unquoted})"


def _escape_regex(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, r'\p{{Punct}}', r'\\$0')"
