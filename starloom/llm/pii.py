"""Detect and mask PII using regexes for standard formats and a trained tagger for the rest."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    regexp_instr,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import rows_to_batch, split_batches_by_size
from starloom.llm.documents import collect_sample, valid_utf8_text
from starloom.llm.pii_examples import build_training_examples
from starloom.llm.pii_patterns import (
    KINDS,
    sort_entities,
    is_plausible,
    find_standard_entities,
)
from starloom.llm.tagger import Entity, LabelledText, Tagger

MAX_SNIPPETS = 6_000
SYNTHETIC_EXAMPLE_COUNT = 18_000
TRAINING_STEPS = 1_200
SNIPPET_LENGTH = 140
BYTES_PER_BATCH = 4 << 20

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_standard": pa.bool_(),
    }
)
RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(FINDING_TYPE), "masked": pa.string()}
)


def train_tagger(
    docs: DataFrame,
    annotated: Sequence[LabelledText] = (),
    max_snippets: int = MAX_SNIPPETS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train on any `annotated` texts plus one snippet each from up to `max_snippets` documents."""
    text = valid_utf8_text()
    first_match_pos = nullif(regexp_instr(text, lit("[0-9@]")), lit(0))
    midpoint = coalesce(first_match_pos, pmod(F.hash(text), length(text) + 1))
    start = greatest(lit(1), midpoint - SNIPPET_LENGTH // 2)
    snippets = docs.select(substring(text, start, lit(SNIPPET_LENGTH)).alias("snippet"))
    sample = collect_sample(snippets, max_snippets)["snippet"].to_pylist()
    examples = build_training_examples(sample, SYNTHETIC_EXAMPLE_COUNT)
    return Tagger.train([*annotated, *examples], len(KINDS), steps)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id`, sorted PII `findings` and the `masked` text for each input row.

    Each finding has a `kind`, `start` and `end` offsets in code points, and an `is_standard` flag
    for regex matches. Regex matches are always kept, even when different kinds overlap. The tagger
    scans the full text and adds spans that overlap no regex match and pass validation for their
    kind. Null text is treated as empty. Results depend only on the text, so duplicate rows get the
    same findings and ids may be null. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        partial(_scan_batches, tagger), from_arrow_schema(RESULT_SCHEMA)
    )


def _scan_batches(
    tagger: Tagger, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", BYTES_PER_BATCH):
        rows = []
        doc_ids = batch["doc_id"].to_pylist()
        texts = batch["text"].to_pylist()
        for doc_id, text, predictions in zip(
            doc_ids, texts, tagger.find(texts), strict=True
        ):
            regex_entities = find_standard_entities(text)
            tagger_entities = set(
                _filter_tagged_entities(text, regex_entities, predictions)
            )
            entities = sort_entities([*regex_entities, *tagger_entities])
            findings = [
                (KINDS[e.kind], e.start, e.end, e not in tagger_entities)
                for e in entities
            ]
            rows.append((doc_id, findings, _mask_entities(text, entities)))
        yield rows_to_batch(rows, RESULT_SCHEMA)


def _filter_tagged_entities(
    text: str, regex_entities: list[Entity], predictions: list[Entity]
) -> Iterator[Entity]:
    regex_mask = bytearray(len(text))
    for start, end, _ in regex_entities:
        regex_mask[start:end] = b"\x01" * (end - start)
    for entity in predictions:
        span = slice(entity.start, entity.end)
        if not any(regex_mask[span]) and is_plausible(entity.kind, text[span]):
            yield entity


def _mask_entities(text: str, entities: list[Entity]) -> str:
    """Replace each entity with `<kind>`, merging overlapping ones under the first one's kind."""
    parts, cursor = [], 0
    for start, end, kind in entities:
        if start >= cursor:
            parts.append(f"{text[cursor:start]}<{KINDS[kind]}>")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
