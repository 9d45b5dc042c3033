"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is reduced to a run: one entry per distinct text, sorted by digest. A digest's
leading bits determine its root partition in a binomial tree over all partitions. Each round
shuffles entries one level up that tree, and each partition merges the runs it receives. Because
every digest range has its own root, load stays balanced through the last round, and a merge
receives at most one entry per text from each source partition, however many duplicates exist.

The merge shuffles digests rather than text. To guard against hash collisions, entries are merged
only if their SHA-256, length and an independent second hash all match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starloom.llm.documents import (
    WHITESPACE,
    document_key,
    select_documents,
    text_or_empty,
)
from starloom.llm.groups import join_skewed_groups
from starloom.llm.workspace import Workspace, store_result, workspace
from starloom.operators.skew import get_shuffle_partitions

BITS_PER_ROUND = 3


def find_exact_copies(
    docs: DataFrame, bits_per_round: int = BITS_PER_ROUND
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. Exactly one row per group is `kept`: the one with the most code points,
    then the smallest id (nulls last). Identical rows count separately, texts are never truncated,
    and empty input gives empty output. Each round merges 2**`bits_per_round` runs.
    """
    with workspace(docs.sparkSession) as scratch:
        entries, num_partitions = _build_entries(scratch, docs)
        groups = scratch.store(
            tree_reduce_entries(entries, num_partitions, bits_per_round)
        )
        members = entries.select("identity", col("best").alias("own"))
        return store_result(
            join_skewed_groups(members, groups, "identity", ["own.serial"]).select(
                col("own.doc_id").alias("doc_id"),
                col("best.doc_id").alias("keep_id"),
                col("members").alias("group_size"),
                (col("own.serial") == col("best.serial")).alias("kept"),
                lower(F.hex("identity.digest")).alias("text_sha256"),
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, bits_per_round: int = BITS_PER_ROUND
) -> DataFrame:
    """Return the rows that `find_exact_copies` marks as `kept`, with all input columns."""
    with workspace(docs.sparkSession) as scratch:
        groups = tree_reduce_entries(*_build_entries(scratch, docs), bits_per_round)
        selection = store_result(groups.select("best.doc", lit(1).alias("copies")))
    return select_documents(docs, selection)


def tree_reduce_entries(
    entries: DataFrame, num_partitions: int, bits_per_round: int
) -> DataFrame:
    """Reduce entries to one per `identity`, with the minimum `best` and the sum of `members`.

    `holder` is an entry's current partition id and must be less than `num_partitions`. Each round
    replaces some of its bits with those of the entry's root partition.
    """
    num_bits = max(1, (num_partitions - 1).bit_length())
    root = conv(F.hex(substring("identity.digest", 1, 4)), 16, 10).cast("long")
    runs = entries
    for bit_offset in range(0, num_bits, bits_per_round):
        mask = (1 << min(num_bits, bit_offset + bits_per_round)) - 1
        parent = col("holder").bitwiseAND(~mask).bitwiseOR(root.bitwiseAND(mask))
        runs = runs.withColumn("holder", parent.cast("int"))
        # The first round uses the aggregation's shuffle, which sorts and combines runs map-side.
        if bit_offset:
            runs = runs.repartitionById(1 << num_bits, "holder")
        runs = runs.groupBy("holder", "identity").agg(
            F.min("best").alias("best"), F.sum("members").alias("members")
        )
    return runs.drop("holder")


def _build_entries(scratch: Workspace, docs: DataFrame) -> tuple[DataFrame, int]:
    """Return per-row entries, materialized for stable retries, and the tree's partition count."""
    texts = docs.select(
        "doc_id",
        document_key().alias("doc"),
        (-length(text_or_empty())).alias("shortness"),
        _remove_whitespace(text_or_empty()).alias("squeezed"),
        monotonically_increasing_id().alias("serial"),
    )
    fingerprint = struct(
        unhex(sha2("squeezed", 256)).alias("digest"),
        octet_length("squeezed").alias("length"),
        xxhash64("squeezed").alias("witness"),
    )
    entries, metrics = scratch.store_measured(
        texts.select(
            spark_partition_id().alias("holder"),
            fingerprint.alias("identity"),
            struct("shortness", "doc", "serial", "doc_id").alias("best"),
            lit(1).cast("long").alias("members"),
        ),
        last_holder=F.max("holder"),
    )
    return entries, max(
        metrics["last_holder"] + 1, get_shuffle_partitions(docs.sparkSession)
    )


def _remove_whitespace(text: Column) -> Column:
    # Chained literal replacements operate on bytes and are cheaper than a single regex.
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)
