"""Deduplicate passages across documents using difference-cover anchors and seed-and-extend.

A difference cover is a set of residues such that any two positions can be shifted onto members of
the set by the same offset, smaller than the period. Word n-grams (anchors) are hashed only at those
positions, about a fifth of the total, and are just short enough that two identical windows always
contain one at the same offset.

Each repeated anchor is extended word by word in both directions against its leader, the occurrence
in the earliest document. This costs one comparison per occurrence regardless of group size. A
window around the anchor that differs from the leader's may still match a third occurrence. These
few pending windows at match boundaries are resolved by comparing their hashes.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starloom.llm.arrays import (
    SPANS_TYPE,
    Span,
    rows_to_batch,
    split_batches_by_size,
    find_gaps,
    merge_spans,
)
from starloom.llm.documents import KEY, WHITESPACE, document_key, text_or_empty
from starloom.llm.groups import count_group_sizes, join_skewed_groups
from starloom.llm.workspace import Workspace, store_result, workspace

WINDOW_WORDS = 50
# Perfect difference sets, which are the minimal covers for their periods.
DIFFERENCE_COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}
# Texts are compared in excerpts, each covering the anchors in this many word positions.
EXCERPT_STRIDE = 256
BYTES_PER_BATCH = 4 << 20
WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))

ANCHOR_SCHEMA = pa.schema({"doc": KEY, "position": pa.int32(), "anchor": pa.int64()})
EXCERPT_TYPE = pa.struct({"doc": KEY, "start": pa.int32(), "end": pa.int32()})
EXCERPT_SCHEMA = pa.schema({"excerpt": EXCERPT_TYPE, "words": pa.binary()})
RUN_SCHEMA = pa.schema(
    {
        "doc": KEY,
        "start": pa.int32(),
        "end": pa.int32(),
        "digests": pa.list_(pa.binary()),
    }
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": SPANS_TYPE,
        "kept": pa.string(),
    }
)


@dataclass(frozen=True)
class Cover:
    """A difference cover that defines anchor positions for a given window size in words."""

    window: int
    period: int
    residues: Sequence[int]

    @classmethod
    def for_window(cls, window: int) -> "Cover":
        """Return the sparsest cover whose anchors span more than a third of the window."""
        period = max(
            period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) > window
        )
        return cls(window, period, DIFFERENCE_COVERS[period])

    @property
    def gram(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.period + 1

    def positions(self, word_count: int) -> np.ndarray:
        """Return a text's anchor positions, or an empty array if it is shorter than one window."""
        if word_count < self.window:
            return np.empty(0, np.int64)
        positions = np.add.outer(
            np.arange(0, word_count, self.period), self.residues
        ).ravel()
        return positions[positions + self.gram <= word_count]


class _WordBuffer:
    """A text's words joined by single spaces, so that any word range is one contiguous slice."""

    def __init__(self, data: bytes) -> None:
        text = data.translate(WHITESPACE_TO_SPACE).strip()
        self._text = b" ".join(text.split()) if b"  " in text else text
        padded = b" %b " % self._text if text else b" "
        self._starts = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def runs(self, starts: ArrayLike, ends: ArrayLike) -> list[bytes]:
        """Return the bytes of each word range [start, end). Requires end > start."""
        bounds = zip(
            self._starts[starts].tolist(),
            (self._starts[ends] - 1).tolist(),
            strict=True,
        )
        return [self._text[start:end] for start, end in bounds]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every passage of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, the maximal `removed` word spans, and the
    `kept` words joined by spaces. Words are not normalized, and windows are matched against the
    original input. Nothing is removed from null, empty or short texts, and long texts are not
    truncated. Duplicates within a document, or between rows with the same id, are kept. Null ids
    sort last. Empty input produces empty output.
    """
    cover = Cover.for_window(window)
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc"),
        text_or_empty().cast("binary").alias("data"),
    )
    keyed_texts = texts.select("doc", "data")
    with workspace(docs.sparkSession) as work:
        seeds = _find_seeds(work, keyed_texts, cover)
        runs = work.store(
            _extend_seeds(work, keyed_texts.dropDuplicates(["doc"]), seeds, cover)
        )
        duplicates = (
            runs.where("digests IS NULL")
            .drop("digests")
            .union(_resolve_pending_windows(work, runs, window))
        )
        spans = collect_set(struct("start", "end")).alias("spans")
        spans_by_doc = store_result(duplicates.groupBy("doc").agg(spans))
    texts_with_spans = texts.join(spans_by_doc, "doc", "left").drop("doc")
    return texts_with_spans.mapInArrow(_remove_spans, from_arrow_schema(RESULT_SCHEMA))


def _find_seeds(work: Workspace, texts: DataFrame, cover: Cover) -> DataFrame:
    """Group repeated anchor `positions` by `own` excerpt, leader `excerpt` and relative `shift`."""
    location_cols = ["doc", "position"]
    with workspace(texts.sparkSession) as scratch:
        anchors = scratch.store(
            texts.mapInArrow(
                partial(_hash_anchors, cover), from_arrow_schema(ANCHOR_SCHEMA)
            )
        )
        duplicate_counts = scratch.store(
            count_group_sizes(anchors, "anchor").where("members > 1")
        )
        duplicate_anchors = work.store(
            join_skewed_groups(anchors, duplicate_counts, "anchor", location_cols).drop(
                "members"
            )
        )
    leaders = work.store(
        duplicate_anchors.groupBy("anchor")
        .agg(
            F.min(struct(*location_cols)).alias("leader"),
            F.max("doc.id").alias("last_id"),
            F.count("*").alias("members"),
        )
        .where("last_id > leader.doc.id")
    )

    def build_excerpt_sql(prefix: str) -> str:
        base = f"{prefix}position - {prefix}position % {EXCERPT_STRIDE}"
        return f"""struct({prefix}doc, greatest(0, {base} - {cover.period - 1}) AS start,
            {base} + {EXCERPT_STRIDE + cover.window} AS end)"""

    return work.store(
        join_skewed_groups(duplicate_anchors, leaders, "anchor", location_cols)
        .where(struct(*location_cols) != col("leader"))
        .selectExpr(
            "*",
            f"{build_excerpt_sql('')} AS own",
            f"{build_excerpt_sql('leader.')} AS excerpt",
        )
        .withColumn("position", expr("position - own.start"))
        .groupBy(
            "own",
            "excerpt",
            expr("position - (leader.position - excerpt.start) AS shift"),
        )
        .agg(
            collect_set("position").alias("positions"),
            collect_set(when(col("members") > 2, col("position"))).alias("contested"),
        )
    )


def _extend_seeds(
    work: Workspace, texts: DataFrame, seeds: DataFrame, cover: Cover
) -> DataFrame:
    """Return spans that match an earlier leader, plus runs of pending windows with `digests`."""
    excerpt_refs = seeds.selectExpr("explode(array(own, excerpt)) AS excerpt")
    ref_counts = work.store(count_group_sizes(excerpt_refs, "excerpt"))
    refs_by_doc = ref_counts.groupBy("excerpt.doc").agg(
        collect_list("excerpt").alias("wanted")
    )
    excerpts = work.store(
        texts.join(refs_by_doc, "doc").mapInArrow(
            _extract_excerpts, from_arrow_schema(EXCERPT_SCHEMA)
        )
    )
    # Trim the leader's words to the windows around the anchors; `origin` is their alignment offset.
    origin_sql = f"greatest(shift, array_min(positions) - {cover.period - 1}, 0)"
    prefix_sql = (
        f"substring_index(words, ' ', array_max(positions) + {cover.window} - shift)"
    )
    words_sql = f"substring({prefix_sql}, length(substring_index(words, ' ', {origin_sql} - shift)) + 1)"
    seed_sql = f"struct(excerpt.doc.id AS leader_id, positions, contested, {origin_sql} AS origin, words)"
    seeds_by_excerpt = (
        join_skewed_groups(
            seeds, excerpts, "excerpt", ["own", "shift"], sizes=ref_counts
        )
        .withColumn("words", expr(words_sql).cast("binary"))
        .groupBy(col("own").alias("excerpt"))
        .agg(collect_list(expr(seed_sql)).alias("seeds"))
    )
    compare = partial(_compare_excerpts, cover)
    return excerpts.join(seeds_by_excerpt, "excerpt").mapInArrow(
        compare, from_arrow_schema(RUN_SCHEMA)
    )


def _resolve_pending_windows(
    work: Workspace, runs: DataFrame, window: int
) -> DataFrame:
    """Return the pending windows whose hash also occurs in an earlier document."""
    pending = runs.selectExpr(
        "doc", "start", "posexplode(digests) AS (step, digest)"
    ).selectExpr("doc", "start + step AS start", "digest")
    first_ids = work.store(
        pending.groupBy("digest")
        .agg(F.min("doc.id").alias("first_id"), F.count("*").alias("members"))
        .where("members > 1")
    )
    with_first_id = join_skewed_groups(pending, first_ids, "digest", ["doc", "start"])
    return with_first_id.where("doc.id > first_id").select(
        "doc", "start", col("start") + window
    )


def _hash_anchors(
    cover: Cover, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        positions, anchors = [], []
        for data in batch["data"].to_pylist():
            words = _WordBuffer(data)
            positions.append(starts := cover.positions(len(words)))
            anchors += map(xxh3_64_intdigest, words.runs(starts, starts + cover.gram))
        docs = batch["doc"].take(
            np.repeat(np.arange(len(batch)), list(map(len, positions)))
        )
        columns = [
            docs,
            np.concatenate(positions),
            np.array(anchors, np.uint64).view(np.int64),
        ]
        yield pa.record_batch(columns, names=ANCHOR_SCHEMA.names).cast(ANCHOR_SCHEMA)


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        rows = []
        for row in batch.to_pylist():
            starts, ends = (
                [excerpt[key] for excerpt in row["wanted"]] for key in ("start", "end")
            )
            words = _WordBuffer(row["data"])
            rows += zip(
                row["wanted"],
                words.runs(starts, np.minimum(ends, len(words))),
                strict=True,
            )
        yield rows_to_batch(rows, EXCERPT_SCHEMA)


def _compare_excerpts(
    cover: Cover, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "words", BYTES_PER_BATCH // 16):
        yield rows_to_batch(
            [
                run
                for row in batch.to_pylist()
                for run in _find_excerpt_runs(cover, row)
            ],
            RUN_SCHEMA,
        )


def _find_excerpt_runs(cover: Cover, row: dict) -> Iterator[tuple]:
    """Extend all seeds of one excerpt and yield duplicate and pending runs as `RUN_SCHEMA` rows."""
    doc = row["excerpt"]["doc"]
    offset = row["excerpt"]["start"]
    words = _WordBuffer(row["words"])
    duplicates, pending = [], []
    for seed in row["seeds"]:
        seed_matches, seed_pending = _extend_seed(cover, words, seed)
        pending += seed_pending
        if seed["leader_id"] < doc["id"]:
            duplicates += seed_matches
    for start, end in merge_spans(duplicates):
        yield doc, offset + start, offset + end + cover.window - 1, None
    for start, end in merge_spans(pending):
        windows = words.runs(
            np.arange(start, end), np.arange(start, end) + cover.window
        )
        yield doc, offset + start, None, list(map(xxh3_128_digest, windows))


def _extend_seed(
    cover: Cover, words: _WordBuffer, seed: dict
) -> tuple[list[Span], list[Span]]:
    """Return ranges of window starts around a seed's anchors as (matching the leader, pending)."""
    leader_words = seed["words"].split()
    origin = seed["origin"]
    word_count = len(words)
    excerpt_words = words.runs([origin], [min(word_count, origin + len(leader_words))])[
        0
    ].split()
    boundaries = [
        origin - 1,
        *compress(count(origin), map(ne, excerpt_words, leader_words)),
        origin + len(excerpt_words),
    ]
    matches = []
    pending = []
    ambiguous_positions = set(seed["contested"])
    for position in seed["positions"]:
        boundary_index = bisect_left(boundaries, position)
        start = max(0, position - cover.period + 1)
        end = min(position, word_count - cover.window) + 1
        match_start = min(end, max(start, boundaries[boundary_index - 1] + 1))
        match_end = max(
            match_start, min(end, boundaries[boundary_index] - cover.window + 1)
        )
        matches.append((match_start, match_end))
        if position in ambiguous_positions:
            pending += [(start, match_start), (match_end, end)]
    return matches, pending


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        rows = []
        for row in batch.to_pylist():
            words = _WordBuffer(row["data"])
            removed_spans = merge_spans(
                (span["start"], span["end"]) for span in row["spans"] or ()
            )
            starts, ends = np.array(list(find_gaps(removed_spans, len(words)))).T
            deduped_text = b" ".join(
                words.runs(starts[starts < ends], ends[starts < ends])
            )
            rows.append(
                (
                    row["doc_id"],
                    len(words),
                    removed_spans,
                    deduped_text.decode(errors="replace"),
                )
            )
        yield rows_to_batch(rows, RESULT_SCHEMA)
