"""Report queries that run each operator with production parameters on a folder of Parquet tables.

Reports contain hashes instead of text and tokens, so runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, sha2, size

from starloom.llm.exact_dedup import find_exact_copies
from starloom.llm.language_id import identify_languages, train_identifier
from starloom.llm.mixing import plan_mix
from starloom.llm.near_dedup import find_near_copies
from starloom.llm.neighbours import build_index, search_index
from starloom.llm.packing import tokenize_and_split, pack_pieces
from starloom.llm.pii import detect_pii, train_tagger
from starloom.llm.pii_patterns import KINDS
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.tokenizing import get_tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all duplicate 400-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix the same size as the corpus."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_copies(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the regex matches, plus all detected spans."""
    docs = read_documents(spark, data_dir)
    detections = detect_pii(docs, train_tagger(docs))
    spans_sql = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    regex_findings = F.filter("findings", lambda finding: finding["is_standard"])
    return detections.withColumn("standard", regex_findings).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(standard, one -> one.kind = '{k}'))) AS n_{k}"
            for k in KINDS
        ),
        f"sha2({spans_sql.format('standard')}, 256) AS base_sha256",
        f"{spans_sql.format('findings')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position after packing into 2,048-token sequences."""
    return packing_report(read_documents(spark, data_dir))


def packing_report(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-word passages seen in earlier documents."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return find_near_copies(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def _total_span_length(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
