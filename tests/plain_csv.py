"""A slow character-by-character CSV parser used as a reference implementation in tests."""

from starloom.model.tables import LANDING_FILES
from tests.support import read_table_rows


def parse_csv(text: str, delimiter: str = ",", escape: str = "\\") -> list[list[str]]:
    """Parse CSV text into records, including the header."""
    records, fields, value = [], [], ""
    in_quotes = field_started = False
    pos = 0
    text += "\n"
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        if in_quotes and char == escape and next_char in ('"', escape):
            value += next_char
            pos += 1
        elif in_quotes and char == '"':
            in_quotes = False
        elif in_quotes:
            value += char
        elif char == '"' and not field_started:
            in_quotes = field_started = True
        elif text.startswith(delimiter, pos):
            fields = [*fields, value]
            value = ""
            field_started = False
            pos += len(delimiter) - 1
        elif char == "\n":
            if fields or field_started:
                records.append([*fields, value])
            fields, value, field_started = [], "", False
        elif char + next_char != "\r\n":
            value, field_started = value + char, True
        pos += 1
    return records


def read_delivered_extracts(
    folder: str,
) -> list[tuple[dict, list[str], list[list[str]]]]:
    """Return (file, header, records) for each database extract in the landing files table."""
    extracts = []
    for file in read_table_rows(folder, LANDING_FILES):
        if file["folder"] == "source-sql":
            escape = '"' if file["file_name"].startswith("PRODUCT_") else "\\"
            header, *records = parse_csv(file["file_text"], escape=escape) or [[]]
            extracts.append((file, header, records))
    return extracts
