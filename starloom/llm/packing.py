"""Pack tokenized documents into training sequences using large-item matching and best fit.

A sequence cannot hold three pieces larger than a third of its capacity, so placing them is a
matching problem: pairing the largest unmatched piece with the largest one that still fits maximizes
the number of pairs. Smaller pieces are then placed by best-fit decreasing, and start a new sequence
only if no existing one has room.

Pieces are randomly assigned to shards of bounded size, so each shard reflects the corpus's length
distribution and is packed independently. This step shuffles only lengths, not tokens.
"""

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import rows_to_batch, split_batches_by_size
from starloom.llm.documents import valid_utf8_text
from starloom.llm.tokenizing import WordEncoder
from starloom.llm.workspace import store_result, workspace

MAX_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 50_000
BYTES_PER_BATCH = 32 << 20

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split those longer than `capacity` into pieces.

    Returns `doc_id`, a zero-based `piece` index, the `start` token offset within the document,
    `length`, and `ids` encoded as little-endian uint32. `end_id` is appended to every document, so
    null or empty text produces one token. Only a document's first piece can be shorter than
    `capacity`. Duplicate rows and rows with a null id are treated as separate documents. Empty
    input produces empty output. The tokenizer file is read on the driver and sent with the tasks.
    """
    tokenize = partial(
        _tokenize_batches, Path(tokenizer_path).read_text("utf-8"), end_id, capacity
    )
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(tokenize, from_arrow_schema(PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Each `length` must be between 1 and `capacity`. Existing `sequence_id` and `offset` columns are
    replaced; all other columns are preserved. Pieces of equal length are placed in input order.
    """
    with workspace(pieces.sparkSession) as work:
        indexed_pieces, metrics = work.store_measured(
            pieces.drop("sequence_id", "offset").select(
                struct("*").alias("piece"),
                monotonically_increasing_id().alias("serial"),
            ),
            pieces=count("*"),
        )
        shard_id = pmod(
            xxhash64("serial"), lit(metrics["pieces"] // pieces_per_shard + 1)
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("serial")
            bin_ids, offsets = bin_pack(shard["length"].to_numpy(), capacity)
            row_ids = shard["serial"]
            return pa.table(
                {
                    "serial": row_ids,
                    "sequence_id": row_ids.take(bin_ids),
                    "offset": offsets,
                }
            )

        assignments = (
            indexed_pieces.select(shard_id.alias("shard"), "serial", "piece.length")
            .groupBy("shard")
            .applyInArrow(
                pack_shard, "serial bigint, sequence_id bigint, offset bigint"
            )
        )
        return store_result(
            indexed_pieces.join(assignments, "serial").select(
                "piece.*", "sequence_id", "offset"
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def bin_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id (the index of the first piece in its sequence) and offset."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    sizes = lengths.tolist()
    largest_first = np.argsort(-lengths, kind="stable").tolist()
    large_count = int(np.count_nonzero(3 * lengths > capacity))
    bin_ids = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    bins = _FreeSpaceIndex()
    for first, second in _pair_large_pieces(
        largest_first[:large_count], sizes, capacity
    ):
        used_space = sizes[first]
        if second is not None:
            bin_ids[second], offsets[second] = first, used_space
            used_space += sizes[second]
        bins.add(capacity - used_space, first)
    for piece in largest_first[large_count:]:
        free_space, bin_id = bins.take_tightest(sizes[piece]) or (capacity, piece)
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        bins.add(free_space - sizes[piece], bin_id)
    return bin_ids, offsets


def _pair_large_pieces(
    largest_first: list[int], sizes: list[int], capacity: int
) -> Iterator[tuple[int, int | None]]:
    """Greedily pair each piece with the largest unmatched piece that fits, or with None."""
    unmatched = _FreeSpaceIndex()
    for piece in reversed(largest_first):
        unmatched.add(capacity - sizes[piece], piece)
    while largest := unmatched.take_tightest(0):
        first = largest[1]
        best_fit = unmatched.take_tightest(sizes[first])
        yield first, best_fit[1] if best_fit else None


class _FreeSpaceIndex:
    """Bins (sequences) indexed by free space, each identified by the index of its first piece."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._openers: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, free_space: int, bin_id: int) -> None:
        if not self._openers[free_space]:
            insort(self._sizes, free_space)
        self._openers[free_space].append(bin_id)

    def take_tightest(self, min_space: int) -> tuple[int, int] | None:
        """Pop the best-fit `(free_space, bin_id)` with at least `min_space` free, if any."""
        index = bisect_left(self._sizes, min_space)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        bin_id = self._openers[free_space].pop()
        if not self._openers[free_space]:
            del self._sizes[index]
        return free_space, bin_id


def _tokenize_batches(
    definition: str, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = WordEncoder(definition)
    end_token_bytes = end_id.to_bytes(4, "little")
    for batch in split_batches_by_size(batches, "text", BYTES_PER_BATCH):
        encoded = encoder.encode(batch["text"])
        for sub_batch in split_batches_by_size([batch], "text", BYTES_PER_BATCH // 16):
            rows = []
            for doc_id in sub_batch["doc_id"].to_pylist():
                ids = (
                    next(encoded).astype("<u4", copy=False).tobytes() + end_token_bytes
                )
                token_count = len(ids) // 4
                bounds = [
                    0,
                    *range((token_count - 1) % capacity + 1, token_count + 1, capacity),
                ]
                for piece, (start, end) in enumerate(pairwise(bounds)):
                    rows.append(
                        (doc_id, piece, start, end - start, ids[4 * start : 4 * end])
                    )
            yield rows_to_batch(rows, PIECE_SCHEMA)
