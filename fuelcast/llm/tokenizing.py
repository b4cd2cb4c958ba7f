"""Tokenize text with a ``tokenizers`` file.

Encoding cost is per word, and words repeat across a corpus. For a plain byte-level BPE, texts are therefore split
at boundaries that no token can cross, and only words missing from the worker's cache are encoded. The resulting
ids match those from encoding whole texts, which is the fallback for all other tokenizers.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fuelcast.errors import ConfigurationError
from fuelcast.llm.batches import (
    iter_bounded_slices,
    concat_lists,
    build_list_array,
    lengths_to_offsets,
)
from fuelcast.llm.rows import sanitize_text

# Limit the size of the tokenizer file because it is broadcast.
MAX_FILE_BYTES = 64 * 2**20

_TEXT_BATCH_BYTES = 10 * 2**20
_TOKENIZER_BATCH_BYTES = 2**16
_WORDS_PER_CALL = 128
_MAX_CACHE_BYTES = 16 * 2**20

_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int | None = None,
    output: str = "token_ids",
) -> DataFrame:
    """Add an ``output`` column with the token ids of ``text``, followed by ``end_id`` if given.

    Null text is treated as empty. No special tokens are added, and any that appear in a text are encoded as
    ordinary text. Texts are never truncated or padded. The tokenizer file only needs to exist on the driver.
    """
    if Path(tokenizer_file).stat().st_size > MAX_FILE_BYTES:
        raise ConfigurationError(
            f"A tokenizer file may have at most {MAX_FILE_BYTES} bytes."
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    use_word_cache = _is_plain_byte_level(json.loads(definition))
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the encoder on the broadcast value, which a worker reuses across the tasks of a job.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for texts in iter_bounded_slices(batches, _TEXT_BATCH_BYTES):
            ids = (
                encoder.by_words(texts.cast(pa.string()))
                if use_word_cache
                else encoder.whole(texts)
            )
            yield ids if end_id is None else _append(ids, end_id)

    return docs.withColumn(output, encode_batches(sanitize_text()))


class _Encoder:
    def __init__(self, definition: str) -> None:
        # A task has one core, but by default the library starts one thread per machine core, each with its own caches.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memory = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text directly with the tokenizer."""
        lengths, id_chunks = [], [np.empty(0, np.int32)]
        for batch in iter_bounded_slices([texts], _TOKENIZER_BATCH_BYTES):
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch.tolist(), add_special_tokens=False
                )
            ]
            lengths += map(len, id_lists)
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return build_list_array(np.concatenate(id_chunks), lengths_to_offsets(lengths))

    def by_words(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the same ids as ``whole``, encoding each distinct word only once."""
        data, offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_SPACE[data[1:]]
        is_boundary[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = _from_buffers(data, boundaries).dictionary_encode()
        return concat_lists(
            self._of_words(words.dictionary).take(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _of_words(self, words: pa.StringArray) -> pa.ListArray:
        cache_indices = (
            pc.index_in(words, self._memory["word"]).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._memory) + np.arange(len(misses))
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._of_new_words(words.take(misses))}
        )
        cache = pa.concat_tables([self._memory, new_entries]).combine_chunks()
        used_entries = cache.take(cache_indices)
        self._memory = (
            cache if cache["word"].nbytes <= _MAX_CACHE_BYTES else used_entries
        )
        return used_entries["ids"].combine_chunks()

    def _of_new_words(self, words: pa.StringArray) -> pa.ListArray:
        # Words with a single leading space keep their token boundary when concatenated, so they can share one call.
        data, offsets = _to_buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == ord(" ")) & ~_MAY_BE_SPACE[second_bytes]
        can_concat[::_WORDS_PER_CALL] = False
        ids = self.whole(
            _from_buffers(data, np.append(starts[~can_concat], offsets[-1]))
        ).values
        return build_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
        )


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their zero-based offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _append(lists: pa.ListArray, value: int) -> pa.ListArray:
    offsets = lists.offsets.to_numpy()
    return build_list_array(
        np.insert(lists.values.to_numpy(), offsets[1:], value),
        offsets + np.arange(len(offsets)),
    )
