"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output and the data directory. Each result is written to Parquet
in the shared directory and read back, so losing an executor only recomputes the current stage. Every stage except
the last preserves its input columns and passes extra columns through unchanged. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import bpe
from fuelcast.llm.language import filter_by_language, fit_language_filters
from fuelcast.llm.line_dedup import remove_boilerplate
from fuelcast.llm.mixing import build_mix, weight_round_robin
from fuelcast.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from fuelcast.llm.rows import make_unique_column_name, sanitize_text
from fuelcast.llm.simhash import drop_near_duplicates
from fuelcast.llm.tables import load_documents, tokenizer_path
from fuelcast.sources.tables import overwrite_and_reload
from fuelcast.workspace import make_unique_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. If no document is labelled, all are dropped.
    Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, update ``n_chars`` and drop documents that were only boilerplate.

    Documents with no lines removed, including those with null or empty text, pass through unchanged.
    """
    removed_lines_col = make_unique_column_name(docs, "removed_lines")
    is_unchanged = F.col(removed_lines_col) == 0
    return (
        remove_boilerplate(docs, output=removed_lines_col)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(removed_lines_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Duplicate rows form a group, as do all blank texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their id; blank texts are dropped."""
    copy_col = make_unique_column_name(docs, "copy")
    return build_mix(docs, weight_round_robin(SOURCE_WEIGHTS), output=copy_col).drop(
        copy_col
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to its text. Null texts have no ids."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE))
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == sanitize_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's persisted output."""
    output_dir = make_unique_path(spark, "corpus")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = overwrite_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
