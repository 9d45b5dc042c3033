"""Compute TF-IDF weights for word shingles using exact corpus-wide document frequencies.

There are as many shingles as words, so one row per shingle is too expensive. Instead, each batch of
texts pre-aggregates its shingle counts and emits one packed array per hash range. Counts are summed
within each range, and only shingles found in multiple texts are shuffled back to their batches.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    rows_to_batch,
    split_batches_by_size,
    build_list_array,
    lookup_sorted,
    mix64,
    find_run_starts,
)
from starloom.llm.workspace import Workspace
from starloom.operators.skew import get_shuffle_partitions

# Target bytes of input text per batch and per hash range.
BATCH_BYTES = 8 << 20
# Shingles in more than this fraction of texts are boilerplate, even if they make up most of a text.
BOILERPLATE_SHARE = 0.5

COUNT_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "range": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)
WEIGHTED_SET_SCHEMA = pa.schema(
    {
        "serial": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
    }
)


def count_shingles(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 63-bit hashes of a text's distinct shingles and their counts.

    Case is ignored. A text with fewer than `width` words, even an empty one, produces one shingle.
    """
    words = text.lower().encode().split()
    words += [b""] * (width - len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + len(shingles)]
    shingles = np.sort(mix64(shingles) >> 1).view(np.int64)
    run_starts = find_run_starts(shingles)
    return shingles[run_starts], np.diff(run_starts, append=len(shingles))


def compute_idf(doc_freqs: np.ndarray, text_count: int, smoothing: float) -> np.ndarray:
    """Compute the smoothed IDF, 1 + ln((n + s) / (df + s)), for shingles found in df of n texts.

    Smoothing adds s = 1 + `smoothing` * n pseudo-documents that contain every shingle. With nonzero
    smoothing, a weight depends on the fraction of texts containing the shingle rather than on the
    corpus size, and decays slowly at low frequencies.
    """
    pseudo_count = 1 + smoothing * text_count
    return 1 + np.log((text_count + pseudo_count) / (doc_freqs + pseudo_count))


def clamp_document_frequencies(doc_freqs: np.ndarray, text_count: int) -> np.ndarray:
    """Floor a text's document frequencies at their median, or the boilerplate threshold if lower.

    Each additional duplicate lowers the IDF of the shared content but not of an edit, so eventually
    one edit would prevent a match. Clamping gives edits the same weight as the shared content at
    any cluster size, while passages more common than that content still weigh less.
    """
    return np.maximum(
        doc_freqs, min(np.median(doc_freqs), BOILERPLATE_SHARE * text_count)
    )


def build_weighted_sets(
    work: Workspace,
    texts: DataFrame,
    text_count: int,
    text_bytes: int,
    width: int,
    smoothing: float,
    min_shared: float,
) -> DataFrame:
    """Compute `shingles`, `weights` and `total` weight for materialized (`serial`, `text`) rows.

    Each weight is the shingle's term frequency times its IDF, from `compute_idf` applied after
    `clamp_document_frequencies`. `shared` is the weight of shingles that also occur in another
    text; texts where it is below `min_shared` * `total` are dropped. Adjacent rows should have
    consecutive `serial` values.
    """
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), text_bytes // BATCH_BYTES
    )
    batched = texts.selectExpr(
        f"serial DIV {text_count // num_partitions + 1} AS batch", "serial", "text"
    )
    frequencies = work.store(
        batched.mapInArrow(
            partial(_count_batch_shingles, width, num_partitions),
            from_arrow_schema(COUNT_SCHEMA),
        )
        .groupBy("range")
        .applyInArrow(_sum_shingle_counts, from_arrow_schema(COUNT_SCHEMA))
    )

    def compute_weights(batch: pa.Table, freq_table: pa.Table) -> pa.Table:
        shared_shingles = _flatten_column(freq_table, "shingles")
        counts = _flatten_column(freq_table, "counts")
        shared_shingles, first_indices = np.unique(shared_shingles, return_index=True)
        counts, rows = counts[first_indices], []
        for row_id, text in zip(
            batch["serial"].to_pylist(), batch["text"], strict=True
        ):
            shingles, term_freqs = count_shingles(text.as_py(), width)
            doc_freqs = lookup_sorted(shared_shingles, counts, shingles, 1)
            idf = compute_idf(
                clamp_document_frequencies(doc_freqs, text_count), text_count, smoothing
            )
            weights = term_freqs * idf
            total_weight = weights.sum()
            shared_weight = weights[doc_freqs > 1].sum()
            if shared_weight >= min_shared * total_weight:
                rows.append((row_id, total_weight, shared_weight, shingles, weights))
        return pa.table(rows_to_batch(rows, WEIGHTED_SET_SCHEMA))

    by_batch = batched.groupBy("batch").cogroup(frequencies.groupBy("batch"))
    return by_batch.applyInArrow(
        compute_weights, from_arrow_schema(WEIGHTED_SET_SCHEMA)
    )


def _count_batch_shingles(
    width: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in split_batches_by_size(batches, "text", 2 * BATCH_BYTES):
        batch_ids = rows["batch"].to_numpy()
        for batch_id in np.unique(batch_ids):
            texts = rows["text"].filter(batch_ids == batch_id)
            batch_shingles = np.concatenate(
                [count_shingles(text.as_py(), width)[0] for text in texts]
            )
            shingles, counts = np.unique(batch_shingles, return_counts=True)
            range_ids = (shingles >> 32) * ranges >> 31
            yield _pack_counts(
                np.full(len(range_ids), batch_id),
                range_ids,
                shingles,
                counts,
                find_run_starts(range_ids),
            )


def _sum_shingle_counts(counted: pa.Table) -> pa.Table:
    shingles = _flatten_column(counted, "shingles")
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, _flatten_column(counted, "counts")).astype(np.int64)[
        inverse
    ]
    shared_indices = np.flatnonzero(totals > 1)
    row_indices = (
        counted["shingles"]
        .combine_chunks()
        .value_parent_indices()
        .to_numpy()[shared_indices]
    )
    batches, ranges = (
        counted[name].to_numpy()[row_indices] for name in ("batch", "range")
    )
    return pa.table(
        _pack_counts(
            batches,
            ranges,
            shingles[shared_indices],
            totals[shared_indices],
            find_run_starts(row_indices),
        )
    )


def _pack_counts(
    batches: np.ndarray,
    ranges: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    run_starts: np.ndarray,
) -> pa.RecordBatch:
    """Pack per-shingle values into list columns, starting a new row at each of `run_starts`."""
    offsets = np.append(run_starts, len(shingles))
    list_columns = [
        build_list_array(offsets, shingles),
        build_list_array(offsets, counts),
    ]
    return pa.record_batch(
        [batches[run_starts], ranges[run_starts], *list_columns], schema=COUNT_SCHEMA
    )


def _flatten_column(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].combine_chunks().flatten().to_numpy()
