"""Byte-level BPE encoding and decoding for DataFrames.

Both are narrow transformations and need no shuffle. Each task pre-tokenizes its texts into pieces, applies
the BPE merges once per distinct piece (see ``merging``) and reassembles the token ids for each text.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.batches import iter_bounded_slices, concat_lists, lengths_to_offsets
from fuelcast.llm.merging import PieceMerger
from fuelcast.llm.rows import sanitize_text

# Pre-tokenization pattern used by common public byte-level vocabularies. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cap the vocabulary size because it is broadcast to executors.
MAX_TOKENS = 2**21

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_IDS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len(self.ranks) > MAX_TOKENS:
            raise ConfigurationError(
                f"A vocabulary may have at most {MAX_TOKENS} tokens."
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, output_column: str = "token_ids"
) -> DataFrame:
    """Tokenize ``text`` without truncation and add the token ids as ``output_column``.

    Null or empty text yields an empty list. There are no special tokens, and rank ties are broken by merging
    the leftmost pair first. Duplicate rows are preserved and get the same ids.
    """
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, ranks_bc.value, pattern)

    return docs_df.withColumn(output_column, encode_udf(sanitize_text()))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_column`` and add the bytes as ``output_column``.

    The output is binary because a list may end partway through a multi-byte character. An empty list yields
    empty bytes. A null list, or one containing a null or unknown id, yields null.
    """
    ranks_bc = df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            _TokenDecoder(ranks_bc.value), iter_bounded_slices(batches, _IDS_PER_BATCH)
        )

    return df.withColumn(output_column, decode_udf(ids_column))


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single UDF, equivalent to ``encode`` followed by ``decode``.

    Chaining the two would need a second Python worker per task and serialize all token ids again.
    """
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _TokenDecoder(ranks_bc.value)
        for token_ids in iter_bounded_slices(
            _encode_batches(batches, ranks_bc.value, pattern), _IDS_PER_BATCH
        ):
            yield pa.StructArray.from_arrays(
                [token_ids, decoder(token_ids)], ["token_ids", "decoded"]
            )

    round_trip = round_trip_udf(sanitize_text())
    return docs_df.withColumns(
        {"token_ids": round_trip["token_ids"], "decoded": round_trip["decoded"]}
    )


def _encode_batches(
    batches: Iterator[pa.Array], ranks: Mapping[bytes, int], pattern: str
) -> Iterator[pa.ListArray]:
    merger = PieceMerger(ranks)
    splitter = regex.compile(pattern)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        pieces_by_text = [
            pa.array(splitter.findall(text.as_py(), concurrent=False), pa.binary())
            for text in texts
        ]
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        token_ids = merger.encode(pieces.dictionary).take(pieces.indices)
        return concat_lists(
            token_ids,
            lengths_to_offsets([len(text_pieces) for text_pieces in pieces_by_text]),
        )

    return map(encode_texts, iter_bounded_slices(batches, _TEXT_BYTES_PER_BATCH))


class _TokenDecoder:
    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = pa.array(list(ranks.values()), pa.int32())

    def __call__(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        offsets = pa.array(
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        token_bytes = self._tokens.take(pc.index_in(token_ids.flatten(), self._ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=token_ids.is_null()),
            b"",
        )
