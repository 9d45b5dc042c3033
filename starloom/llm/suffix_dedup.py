"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A single suffix array would be many times the size of the corpus, so it is built in shards, and only
over suffixes that could start a repeat. A window is the first `length` bytes of a suffix.

1. Each window's partition key (`route`) is its minimizer, the minimum hash of its long n-grams.
   Equal windows share a route. Adjacent windows usually do too, and are shuffled as one segment.
2. A segment is pruned if no other segment shares its route and it cannot repeat within itself.
3. Identical segments are deduplicated and shuffled once, with a copy count.
4. Each shard sorts the suffixes of complete routes. A window is repeated if its suffix array
   interval contains two or more occurrences, including copies.

A passage quoted by many documents skews its route with many distinct segments. These are split
again using longer n-grams, and finally whole windows, so that no shard exceeds a fixed size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from xxhash import xxh3_128_digest

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    SPANS_TYPE,
    rows_to_batch,
    split_batches_by_size,
    expand_ranges,
    find_gaps,
    merge_spans,
    lengths_to_offsets,
    find_run_starts,
)
from starloom.llm.documents import document_key, text_or_empty
from starloom.llm.groups import join_skewed_groups
from starloom.llm.suffix_array import MAX_TEXT_BYTES, shares_prefix, sort_suffixes
from starloom.llm.workspace import Workspace, store_result, workspace
from starloom.operators.skew import get_shuffle_partitions

MIN_LENGTH = 400
MAX_ROUTE_BYTES = MAX_TEXT_BYTES // 2
# Shards and blocks are sized to fit in the CPU cache.
SHARD_BYTES = 1 << 16
WINDOWS_PER_BLOCK = 1 << 16
BYTES_PER_BATCH = 4 << 20

REPEAT_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()}
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_route_bytes: int = MAX_ROUTE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` byte spans and the
    `kept` bytes. A span may split a multi-byte character. Texts are UTF-8 of any length, and null
    is treated as empty. All occurrences are removed, including overlapping ones within a document.
    Matches never cross document boundaries.

    Duplicate rows count as separate occurrences, ids may be null, and empty input produces empty
    output. `max_route_bytes` affects only partitioning, not the result.
    """
    if not 1 <= min_length <= max_route_bytes <= MAX_ROUTE_BYTES:
        raise ValueError(
            f"need 1 <= min_length <= max_route_bytes <= {MAX_ROUTE_BYTES}"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
    )
    gram_sizes = sorted(
        {-(-min_length // 3), min_length - min_length // 25, min_length}
    )
    with workspace(docs.sparkSession) as ws:
        counted_texts = texts.select("key", "data", lit(1).cast("long").alias("copies"))
        repeats = _find_repeated_spans(
            ws, counted_texts, min_length, gram_sizes, max_route_bytes
        )
        spans = collect_set(struct("start", "end")).alias("spans")
        spans_by_doc = store_result(repeats.groupBy("key").agg(spans))
    texts_with_spans = texts.join(spans_by_doc, "key", "left").drop("key")
    return texts_with_spans.mapInArrow(_remove_spans, from_arrow_schema(RESULT_SCHEMA))


def _find_repeated_spans(
    ws: Workspace,
    texts: DataFrame,
    length: int,
    gram_sizes: Sequence[int],
    max_route_bytes: int,
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) of repeated windows in texts (`key`, `data`, `copies`)."""
    candidates = _find_candidate_segments(ws, texts, length, gram_sizes[0])
    distinct_segments = ws.store(
        candidates.groupBy("digest", "route", "size").agg(
            F.min(struct("key", "start")).alias("place"),
            F.sum("copies").alias("copies"),
            count("*").alias("members"),
        )
    )
    route_stats = distinct_segments.groupBy("route").agg(
        count("*").alias("members"), F.sum("size").alias("load")
    )
    skewed_routes = ws.store(
        route_stats.where((col("load") > max_route_bytes) & lit(len(gram_sizes) > 1))
    )
    segment_refs = join_skewed_groups(
        distinct_segments.drop("members"), skewed_routes, "route", ["digest"], "left"
    )
    segments, metrics = ws.store_measured(
        _fetch_segments(texts, segment_refs), crowded=count_if("is_crowded")
    )
    repeats = (
        segments.where("NOT is_crowded")
        .repartition(get_shuffle_partitions(texts.sparkSession), "route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_process_shards, length), from_arrow_schema(REPEAT_SCHEMA))
    )
    if metrics["crowded"]:
        skewed = segments.where("is_crowded").selectExpr(
            "digest AS key", "data", "copies"
        )
        repeats = repeats.union(
            _merge_segment_spans(
                _find_repeated_spans(
                    ws, skewed, length, gram_sizes[1:], max_route_bytes
                )
            )
        )
    occurrences = candidates.select("key", "digest", col("start").alias("base"))
    return join_skewed_groups(
        occurrences, repeats, "digest", ["key", "base"], sizes=distinct_segments
    ).selectExpr("key", "base + start AS start", "base + end AS end")


def _merge_segment_spans(spans: DataFrame) -> DataFrame:
    """Merge each segment's spans into maximal ones to avoid joining many short spans to every copy."""
    window_spec = Window.partitionBy("key").orderBy("start")
    follows_gap = col("start") > lag("end").over(window_spec)
    runs = spans.withColumn("follows_gap", follows_gap).withColumn(
        "run", count_if("follows_gap").over(window_spec)
    )
    return runs.groupBy("key", "run").agg(F.min("start"), F.max("end")).drop("run")


def _find_candidate_segments(
    ws: Workspace, texts: DataFrame, length: int, gram: int
) -> DataFrame:
    """Return the locations of segments whose minimizer occurs more than once."""
    schema = pa.schema(
        {
            "key": to_arrow_type(texts.schema.toNullable()["key"].dataType),
            "copies": pa.int64(),
            "start": pa.int32(),
            "size": pa.int32(),
            "route": pa.int64(),
            "is_periodic": pa.bool_(),
            "digest": pa.binary(),
        }
    )
    split_fn = partial(_split_segments, schema, length, gram)
    segments = ws.store(texts.mapInArrow(split_fn, from_arrow_schema(schema)))
    occurrences = F.sum(col("copies") + col("is_periodic").cast("int"))
    shared_routes = ws.store(
        segments.groupBy("route")
        .agg(count("*").alias("members"), occurrences.alias("occurrences"))
        .where("occurrences > 1")
    )
    return ws.store(
        join_skewed_groups(segments, shared_routes, "route", ["key", "start"]).select(
            schema.names
        )
    )


def _fetch_segments(texts: DataFrame, segment_refs: DataFrame) -> DataFrame:
    """Fetch the bytes of each referenced segment from one representative occurrence."""
    is_skewed = col("load").isNotNull().alias("is_crowded")
    request = struct("digest", "route", "copies", is_skewed, "place.start", "size")
    requests = segment_refs.groupBy("place.key").agg(
        collect_list(request).alias("requests")
    )
    return (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(requests, "key")
        .selectExpr(
            """inline(transform(requests, r -> struct(r.digest, r.route, r.copies, r.is_crowded,
                substring(data, r.start + 1, r.size) AS data)))"""
        )
    )


def _split_segments(
    schema: pa.Schema, length: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = _MinimizerScanner(length, gram)
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        row_indices, parts, digests = [], [], []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for block_start in range(0, len(data) - length + 1, WINDOWS_PER_BLOCK):
                block = data[block_start : block_start + WINDOWS_PER_BLOCK + length - 1]
                starts, sizes, routes, is_periodic = scanner.segments(block)
                bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
                digests += [xxh3_128_digest(block[start:end]) for start, end in bounds]
                row_indices += [row_index] * len(starts)
                parts.append((block_start + starts, sizes, routes, is_periodic))
        if parts:
            parent_columns = batch.select(["key", "copies"]).take(row_indices).columns
            columns = [
                *parent_columns,
                *map(np.concatenate, zip(*parts, strict=True)),
                digests,
            ]
            yield pa.record_batch(columns, names=schema.names).cast(schema)


class _MinimizerScanner:
    """Finds runs of windows that share a minimizer (the minimum polynomial n-gram hash)."""

    def __init__(self, length: int, gram: int) -> None:
        self._length, self._gram = length, gram
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._powers = np.cumprod(np.full(WINDOWS_PER_BLOCK + length, GOLDEN_GAMMA))
        self._inverses = (
            np.cumprod(np.full(WINDOWS_PER_BLOCK + length, inverse)) * GOLDEN_GAMMA
        )

    def segments(self, block: bytes) -> tuple[np.ndarray, ...]:
        """Return each run's start, byte size and route, and whether it could repeat within itself."""
        terms = np.frombuffer(block, np.uint8) * self._powers[: len(block)]
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]
        minimizers = hashes
        covered = 1
        grams_per_window = self._length - self._gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minimizers = np.minimum(minimizers[step:], minimizers[:-step])
            covered = covered + step
        starts = find_run_starts(minimizers)
        # Only periodic text produces long runs of one minimizer. Split them to bound segment size.
        chunk_counts = -(-np.diff(starts, append=len(minimizers)) // self._length)
        starts = np.repeat(starts, chunk_counts) + self._length * expand_ranges(
            0 * starts, chunk_counts
        )
        sizes = np.diff(starts, append=len(minimizers)) + self._length - 1
        routes = minimizers[starts]
        sorted_hashes = np.sort(hashes[hashes <= minimizers.max()])
        is_periodic = (
            sorted_hashes.searchsorted(routes, "right")
            - sorted_hashes.searchsorted(routes)
            > 1
        )
        return starts, sizes, routes.view(np.int64), is_periodic


def _process_shards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group route-sorted segments into shards, never splitting a route, and yield their repeats."""
    shard, shard_size, last_route = [], 0, None
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        columns = (
            batch[name].to_pylist() for name in ("route", "digest", "data", "copies")
        )
        for route, digest, data, copies in zip(*columns, strict=True):
            if shard_size >= SHARD_BYTES and route != last_route:
                yield _find_repeats_in_shard(shard, length)
                shard, shard_size = [], 0
            shard.append((digest, data, copies))
            shard_size = shard_size + len(data)
            last_route = route
    if shard:
        yield _find_repeats_in_shard(shard, length)


def _find_repeats_in_shard(
    shard: list[tuple[bytes, bytes, int]], length: int
) -> pa.RecordBatch:
    digests, segments, copies = zip(*shard, strict=True)
    text = np.frombuffer(b"".join(segments), np.uint8)
    offsets = lengths_to_offsets(list(map(len, segments)))
    # Suffixes whose window would cross into the next segment get zero weight.
    window_counts = np.diff(offsets) - length + 1
    weights = np.zeros(len(text), np.int8)
    weights[expand_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(copies, 2), window_counts
    )

    suffixes = sort_suffixes(text, length)
    interval_ids = np.cumsum(~shares_prefix(text, suffixes, length))
    valid_indices = np.flatnonzero(weights[suffixes])
    suffixes = suffixes[valid_indices]
    interval_ids = interval_ids[valid_indices]
    starts = np.sort(
        suffixes[np.bincount(interval_ids, weights[suffixes])[interval_ids] > 1]
    )

    segment_ids = offsets.searchsorted(starts, "right") - 1
    run_starts = find_run_starts(starts - np.arange(len(starts)) + segment_ids)
    span_starts = starts[run_starts] - offsets[segment_ids[run_starts]]
    span_ends = span_starts + np.diff(run_starts, append=len(starts)) + length - 1
    return pa.record_batch(
        [pa.array(digests).take(segment_ids[run_starts]), span_starts, span_ends],
        schema=REPEAT_SCHEMA,
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", BYTES_PER_BATCH):
        rows = []
        for row in batch.to_pylist():
            data = row["data"]
            removed_spans = merge_spans(
                (span["start"], span["end"]) for span in row["spans"] or ()
            )
            kept_bytes = b"".join(
                data[start:end] for start, end in find_gaps(removed_spans, len(data))
            )
            rows.append((row["doc_id"], len(data), removed_spans, kept_bytes))
        yield rows_to_batch(rows, RESULT_SCHEMA)
