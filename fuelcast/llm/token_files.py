"""ORC storage for token ids, supporting sequential reads for training and point lookups by document id.

Each file holds one sorted range of document ids. ORC stores their tokens as a single stream of run-length
encoded, bit-packed integers, split into stripes that tasks read independently. Every stripe has a row index with
min/max id statistics per row group, and a Bloom filter on its ids, so a lookup can skip nearly all data
using metadata alone.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.prefix_sums import with_prefix_sum
from fuelcast.llm.tokenizing import tokenize
from fuelcast.operators.skew import task_count
from fuelcast.workspace import materialize

SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. ``files`` defaults to the number of shuffle partitions.

    Stripes are the unit of read parallelism, and row groups (at least 1,000 documents) the unit of data skipping.
    """

    files: int | None = None
    stripe_bytes: int = 32 * 2**20
    row_group_documents: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the Spark ORC writer options for this layout."""
        return {
            "compression": self.compression,
            # Format 0.12 uses run-length encoding v2 (RLEv2), which supports bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(
                min(self.row_group_documents, 10_000)
            ),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_documents),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write to a new directory sorted by ``doc_id``.

    Null or empty text yields only the EOS token. Null ids sort first. Rows with duplicate ids are all kept, ordered
    by text hash. Other columns are dropped, and empty input produces a directory with no rows.
    """
    num_files = layout.files or task_count(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("split")
    )
    # The input partition id only breaks ties between identical rows, so that any number of them can span files.
    sort_keys = ["doc_id", F.xxhash64("text"), "split"]
    sorted_texts = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    tokenized = tokenize(sorted_texts, tokenizer_file, eos_token_id)
    tokenized = tokenized.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )
    tokenized.write.options(**layout.options()).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens``, ``token_ids`` and ``file``, optionally filtered to ``doc_ids`` via the index."""
    df = (
        spark.read.schema(SCHEMA)
        .orc(path)
        .withColumn("file", F.col("_metadata.file_name"))
    )
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(*doc_ids))


def with_token_offsets(docs: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``start``, the global token offset. Expects all documents, in their read order."""
    indexed = materialize(
        docs.drop("token_ids").withColumn("start", F.monotonically_increasing_id())
    )
    return with_prefix_sum(
        indexed, [], ["doc_id", "file", "start"], F.col("n_tokens"), "start"
    )
