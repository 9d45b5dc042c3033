"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source's target gives all its documents the same expected number of copies, say 1.4. Each gets the
integer part, and the fractional part is its probability of an extra copy. Sampling independently
would miss the target by many documents. Instead, documents are paired and mass (expected words) is
transferred between them, in a random direction that preserves both expectations, until one has an
inclusion probability of 0 or 1. The other, the residual, is paired with the next document. Each node
of a reduction tree does this for a few dozen documents and passes its residual to its parent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.documents import (
    WORD_PATTERN,
    document_key,
    select_documents,
    text_or_empty,
)
from starloom.llm.groups import join_skewed_groups
from starloom.llm.workspace import Workspace, store_result, workspace
from starloom.operators.sequence import add_row_numbers, with_lag_lead

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name, or a sequence cycled over the sources in code point order, null last."""

FAN_IN = 64


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per row.

    Sizes are in words. `budget` times the corpus size is allocated to sources by weight. Each target
    is capped at `max_copies` times the source size, and the excess is redistributed by weight. A
    source's sampled word count differs from its target by at most half of one of its documents. The
    result depends only on the rows and `seed`, not on row order or partitioning.

    Null is treated as a regular source, and sources missing from a mapping have weight 0. Null or
    blank texts have size 0 and are sampled independently at their source's rate. Duplicate rows and
    rows with a null id are separate documents. Texts are not truncated, and empty input produces
    empty output.
    """
    return _build_mix_plan(docs, weights, budget, max_copies, seed).drop("doc")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, as many times as `plan_mix` specifies."""
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed).filter("copies > 0")
    return select_documents(
        docs, plan.groupBy("doc").agg(F.sum("copies").alias("copies")), "source"
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    with workspace(docs.sparkSession) as work:
        doc_sizes = work.store(
            docs.select(
                "doc_id",
                document_key("source").alias("doc"),
                struct("source").alias("origin"),
                regexp_count(text_or_empty(), lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        sources, corpus_stats = work.store_measured(
            doc_sizes.groupBy("origin").agg(
                F.sum("size").alias("source_size"), count("*").alias("members")
            ),
            size=F.sum("source_size"),
            most_members=F.max("members"),
        )
        weighted_sources = work.store(_with_weight(sources, weights))
        targets = _with_target(
            weighted_sources, budget * corpus_stats["size"], max_copies
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        doc_rates = work.store(
            join_skewed_groups(doc_sizes, targets, "origin", ["serial"]).withColumns(
                {
                    "whole": floor(rate),
                    "chance": rate % 1,
                    "draw": xxhash64(lit(seed), "doc"),
                }
            )
        )
        extra_copies = _sample_extra_copies(
            work, doc_rates, corpus_stats["most_members"]
        ).withColumn("extra", lit(1))
        copies = col("whole") + coalesce("extra", lit(0))
        return store_result(
            doc_rates.join(extra_copies, "serial", "left").select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (copies * col("size")).alias("taken"),
                "origin.source",
                copies.alias("copies"),
                "doc",
            )
        )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = col("origin.source")
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(source_col.eqNullSafe(source), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked = add_row_numbers(
        sources.withColumn("unnamed", source_col.isNull()),
        ["unnamed", "origin"],
        "rank",
    )
    weight_cycle = array(*(lit(float(value)) for value in weights))
    weight = get(weight_cycle, ((col("rank") - 1) % len(weights)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_target(sources: DataFrame, total_words: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: uncapped sources absorb the excess by weight."""
    weight = col("weight")
    cap = col("source_size") * max_copies
    water_level = 0.0
    while True:
        is_capped = weight * water_level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else water_level
        )
        if next_level <= water_level:
            return sources.withColumn(
                "target", least(weight * water_level, cap.cast("double"))
            )
        water_level = next_level


def _sample_extra_copies(
    work: Workspace, doc_rates: DataFrame, max_source_docs: int
) -> DataFrame:
    """Return the `serial` of every document sampled for an extra copy."""
    is_sampled = _hash_to_uniform(col("draw")) < col("chance")
    selected = doc_rates.filter((col("size") == 0) & is_sampled).select("serial")
    pending = _assign_leaves(doc_rates.filter("size > 0 AND chance > 0"))
    num_nodes = max_source_docs
    while True:
        candidates = array_sort(collect_list("contender"))
        grouped = pending.groupBy("origin", "node").agg(candidates.alias("contenders"))
        level_results = work.store(
            grouped.select(
                "origin", "node", _pivotal_sample(col("contenders")).alias("result")
            )
        )
        selected = selected.union(level_results.select(explode("result.winners")))
        pending = level_results.selectExpr(
            "origin", f"node DIV {FAN_IN} AS node", "result.residual AS contender"
        )
        num_nodes = -(-num_nodes // FAN_IN)
        if num_nodes <= 1:
            break
    # A source's final residual is unpaired, so round it in the direction closer to the target.
    rounded_up = pending.select("contender.*").filter("2 * mass >= size")
    return selected.union(rounded_up.select("serial"))


def _assign_leaves(doc_rates: DataFrame) -> DataFrame:
    """Hash each source's documents into leaves of about `FAN_IN` and compute their mass."""
    # Duplicate rows share a hash. Rehash with their position to spread them across leaves.
    numbered = with_lag_lead(doc_rates, ["draw"], ["serial"], ["serial"])
    row_hash = xxhash64("draw", "position")
    mass = col("chance") * col("size")
    return numbered.select(
        "origin",
        pmod(row_hash, ceil(col("members") / FAN_IN)).alias("node"),
        struct(row_hash.alias("draw"), "serial", "size", mass.alias("mass")).alias(
            "contender"
        ),
    )


def _pivotal_sample(candidates: Column) -> Column:
    """Reduce a node's candidates to the selected serials (`winners`) and one `residual`."""
    empty_array = array().cast("array<bigint>")
    initial_state = struct(
        empty_array.alias("winners"), candidates[0].alias("residual")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    """Transfer mass between the residual and `newcomer` until one has probability 0 or 1."""
    current = state["residual"]
    selected = state["winners"]
    total_mass = current["mass"] + newcomer["mass"]
    pair_hash = xxhash64(current["draw"], newcomer["draw"])

    def build_state(selected_ids: Column, residual: Column, mass: Column) -> Column:
        next_residual = struct(
            xxhash64(pair_hash).alias("draw"),
            residual["serial"].alias("serial"),
            residual["size"].alias("size"),
            mass.alias("mass"),
        )
        return struct(selected_ids.alias("winners"), next_residual.alias("residual"))

    def transfer(src: Column, dst: Column) -> Column:
        saturated = build_state(
            array_append(selected, dst["serial"]), src, total_mass - dst["size"]
        )
        return when(total_mass >= dst["size"], saturated).otherwise(
            build_state(selected, dst, total_mass)
        )

    gain = least(current["size"] - current["mass"], newcomer["mass"])
    loss = least(newcomer["size"] - newcomer["mass"], current["mass"])
    # This probability makes the expected change in mass zero for both documents.
    current_gains = _hash_to_uniform(pair_hash) * (gain + loss) < loss
    return when(current_gains, transfer(newcomer, current)).otherwise(
        transfer(current, newcomer)
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 11) / float(2**53)
