"""Predefined corpus queries over the ``documents`` and ``embeddings`` tables of a data directory.

Each query runs one operator over a full table and reports sizes and digests, so that two runs can be compared
without transferring the texts or token ids.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import bpe
from fuelcast.llm.embedding_dedup import group_similar_vectors
from fuelcast.llm.language import identify_languages, fit_language_filters
from fuelcast.llm.line_dedup import remove_boilerplate
from fuelcast.llm.mixing import plan_mix, weight_round_robin
from fuelcast.llm.neighbours import ProjectionIndex
from fuelcast.llm.secret_scan import RULE_KINDS, fit_detector, scan_secrets
from fuelcast.llm.sharding import assign_shards, link_equal_texts
from fuelcast.llm.simhash import group_near_duplicates
from fuelcast.llm.tables import load_documents, load_embeddings, tokenizer_path
from fuelcast.llm.token_files import (
    read_token_files,
    with_token_offsets,
    write_token_files,
)
from fuelcast.workspace import make_unique_path

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    plan = plan_mix(load_documents(spark, data_dir), weight_round_robin(SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training to measure accuracy."""
    docs = load_documents(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out.alias("held_out"), "language.*")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates, its group, and whether deduplication keeps it."""
    return group_similar_vectors(load_embeddings(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and return each text with its count of removed lines."""
    return remove_boilerplate(load_documents(spark, data_dir)).select(
        "doc_id", "text", "removed_lines"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_and_decode(load_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a detector on labelled ``findings``, scan ``docs``, and return per-rule counts, a digest and all spans."""
    scanned = scan_secrets(docs, fit_detector(findings))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts where capacity allows.

    ``grown_shard`` is null: each assignment depends on the other documents, so adding a shard requires resharding.
    """
    docs = load_documents(spark, data_dir)
    content = F.coalesce("text", F.lit("")).cast("binary")
    # A stored document consists of an eight-byte id followed by its text.
    size = F.length(content).cast("long") + 8
    doc_stats = docs.select(
        "doc_id", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    sharded = assign_shards(
        doc_stats.withColumn("law", F.lit("rows")), link_equal_texts(docs)
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, token count and token id checksum."""

    @F.arrow_udf("long")
    def compute_checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids],
            pa.int64(),
        )

    path = make_unique_path(spark, "tokens")
    write_token_files(
        load_documents(spark, data_dir),
        path,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    stored = read_token_files(spark, path).withColumn(
        "ids_crc32", compute_checksum("token_ids")
    )
    return with_token_offsets(stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = load_embeddings(spark, data_dir)
    return ProjectionIndex(vectors).search(vectors.filter("vec_id % 100 = 0"))
