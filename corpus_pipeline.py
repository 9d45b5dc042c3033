"""Turn a raw corpus into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the schema of the documents table. A document that is upsampled during mixing
appears as multiple identical rows, each of which is packed.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.language_id import drop_unidentified, train_identifier
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.queries import SOURCE_WEIGHTS, packing_report, read_documents
from starloom.llm.workspace import get_result_workspace, workspace
from starloom.sources.scratch import releasing_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return drop_unidentified(docs, train_identifier(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source has its target share of the word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and assign every chunk to a sequence."""
    return packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in `sf_dir`, materializing each stage's output.

    Once a stage's output is written, its scratch tables and the previous output are deleted. Only
    the final output remains in the shared directory; nothing remains if an earlier stage fails.
    """
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with stack.pop_all():
                is_last = stage_number == len(STAGES)
                output = (
                    get_result_workspace(spark)
                    if is_last
                    else stack.enter_context(workspace(spark))
                )
                with releasing_scratch(spark):
                    docs = output.store(stage(spark, docs, sf_dir))
    return docs
