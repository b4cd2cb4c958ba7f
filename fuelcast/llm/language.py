"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, with one bit per language
in every slot, so probing an n-gram returns a bitmask of all the languages that contain it. A text is assigned
the language with the highest n-gram hit rate, corrected for each filter's false positive rate.

Typical scores vary by language. In scripts with thousands of letters, most longer n-grams of a clean text are too
rare to be in any filter, so filtering thresholds are calibrated per language on held-out texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.rows import deterministic_uniform, sanitize_text
from fuelcast.workspace import materialize

UNDETERMINED = "und"
# The filters take 1 MiB per eight languages, so this caps the broadcast at 64 MiB.
MAX_LANGUAGES = 512

_SLOT_BITS = 20
_MAX_NGRAM_LENGTH = 5
_NGRAMS_PER_BATCH = 2**21
_HOLDOUT_FRACTION = 0.25
# Median score at which a filter is considered to cover its language well, as is typical for small alphabets.
_COVERAGE_THRESHOLD = 0.8
# Odd multipliers: one to mix each character into the hash, and one per Bloom filter probe.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = np.array([[0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class LanguageSettings:
    """Sampling and n-gram selection settings for fitting the filters.

    A language with more than ``sample_documents`` labelled texts is downsampled to about that many. Its filter
    holds the n-grams whose relative frequency is at least ``min_share``, and at least ``dominance`` times their
    relative frequency in any other language. This keeps quotations and mislabelled texts from saturating the filters.
    """

    sample_documents: int = 2000
    min_share: float = 1e-5
    dominance: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters. ``slices[i]`` holds one byte per slot: the bits of languages ``8 * i`` to ``8 * i + 7``.

    ``usual_scores`` holds each language's median score on its held-out texts.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    usual_scores: np.ndarray | float = 1.0


def fit_language_filters(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageFilters:
    """Fit one Bloom filter per language from the ``text`` and ``lang`` columns.

    Rows with a null ``lang`` are ignored, and texts are deduplicated. With no labelled rows, the result has
    no languages. Median scores come from calibration filters fitted with a quarter of the sample held out;
    if a language has only one text, it is used for both fitting and scoring.
    """
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    doc_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ConfigurationError(f"The filters hold at most {MAX_LANGUAGES} languages.")
    rate_rows = [
        (lang, language_id, settings.sample_documents / count)
        for language_id, (lang, count) in enumerate(doc_counts)
    ]
    sampling_rates = labelled_docs.sparkSession.createDataFrame(
        rate_rows, "lang string, language int, rate double"
    )
    sample = labelled_docs.join(F.broadcast(sampling_rates), "lang").filter(
        deterministic_uniform(settings.seed, "text") < F.col("rate")
    )
    sample = _assign_holdout_split(
        materialize(sample.select("language", "text").distinct()), settings.seed
    )

    languages = tuple(lang for lang, _ in doc_counts)
    ngram_counts = materialize(_aggregate_ngram_counts(sample))
    train_counts = ngram_counts.filter("trial_count > 0").withColumn(
        "count", F.col("trial_count")
    )
    median_scores = _compute_median_scores(
        sample.filter("held_out"), _build_filters(train_counts, languages, settings)
    )
    return replace(
        _build_filters(ngram_counts, languages, settings), usual_scores=median_scores
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, output: str = "language"
) -> DataFrame:
    """Add an ``output`` struct of ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

    Each prediction depends only on the row's full ``text``, so duplicate rows get the same result. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the filters have no languages. Ties are
    broken by most labelled rows, then by ascending language name.
    """
    languages = filters.languages
    false_positive_rates = filters.false_positive_rates
    broadcast_slices = docs.sparkSession.sparkContext.broadcast(filters.slices)

    def predict_language(text: str) -> tuple[str, float]:
        scores = _score_languages(text, broadcast_slices.value, false_positive_rates)
        if scores is None:
            return UNDETERMINED, 0.0
        return languages[scores.argmax()], float(scores.max())

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array([predict_language(text.as_py()) for text in texts], result_type)

    return docs.withColumn(output, predict_language_udf(sanitize_text()))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Iterable[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a ``wanted`` language (by default, any fitted language).

    A text is assigned its top-scoring language if it meets that language's threshold: ``min_score``, scaled down
    proportionally when the median score is below 0.8. Otherwise it is rescored without that language's n-grams,
    since a few English terms can outscore the Chinese text around them.
    """
    wanted = set(filters.languages if wanted is None else wanted)
    is_wanted = [lang in wanted for lang in filters.languages]
    false_positive_rates = filters.false_positive_rates
    thresholds = min_score * np.minimum(filters.usual_scores / _COVERAGE_THRESHOLD, 1)
    broadcast_slices = docs.sparkSession.sparkContext.broadcast(filters.slices)

    def matches_language(text: str) -> bool:
        scores = _score_languages(text, broadcast_slices.value, false_positive_rates)
        if scores is not None and not (scores >= thresholds)[scores.argmax()]:
            scores = _score_languages(
                text,
                broadcast_slices.value,
                false_positive_rates,
                without=int(scores.argmax()),
            )
        if scores is None or not (scores >= thresholds).any():
            return False
        return is_wanted[np.where(scores >= thresholds, scores, -1).argmax()]

    @F.arrow_udf("boolean")
    def matches_language_udf(texts: pa.Array) -> pa.Array:
        return pa.array([matches_language(text.as_py()) for text in texts], pa.bool_())

    return docs.filter(matches_language_udf(sanitize_text()))


def _assign_holdout_split(sample: DataFrame, seed: int) -> DataFrame:
    """Flag holdout (``held_out``) and training (``in_trial``) texts, stratified so even rare languages have both."""
    randomized = sample.withColumn(
        "draw",
        F.when(
            F.col("text").rlike(r"\p{L}"),
            deterministic_uniform(seed, "language", "text"),
        ),
    )
    cutoffs = randomized.groupBy("language").agg(
        F.percentile("draw", _HOLDOUT_FRACTION).alias("cut"),
        F.count("draw").alias("texts"),
    )
    return (
        randomized.join(F.broadcast(cutoffs), "language")
        .withColumn("held_out", F.expr("(draw <= cut) IS TRUE"))
        .selectExpr(
            "language", "text", "held_out", "NOT held_out OR texts = 1 AS in_trial"
        )
    )


def _aggregate_ngram_counts(sample: DataFrame) -> DataFrame:
    def count_split_ngrams(is_train: bool) -> DataFrame:
        texts = sample.filter(F.col("in_trial") == is_train).select("language", "text")
        counts = texts.mapInArrow(
            _count_batch_ngrams, "language int, gram long, count long"
        )
        return counts.withColumn("trial_count", F.col("count") * int(is_train))

    sums = (F.sum(name).alias(name) for name in ("count", "trial_count"))
    return (
        count_split_ngrams(True)
        .union(count_split_ngrams(False))
        .groupBy("language", "gram")
        .agg(*sums)
    )


def _build_filters(
    ngram_counts: DataFrame, languages: tuple[str, ...], settings: LanguageSettings
) -> LanguageFilters:
    typical_ngrams = _select_typical_ngrams(ngram_counts, settings)
    slices = np.zeros((-(-len(languages) // 8), 2**_SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_id, bitmap in (
        typical_ngrams.groupBy("language")
        .applyInArrow(_build_bloom_filter, "language int, bitmap binary")
        .collect()
    ):
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        slices[language_id // 8] |= bits << (7 - language_id % 8)
        fill_ratios[language_id] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios ** len(_PROBE_MULTIPLIERS))


def _compute_median_scores(sample: DataFrame, filters: LanguageFilters) -> np.ndarray:
    """Return each language's median nonzero score on its own texts, or 1 if it has no nonzero scores."""
    false_positive_rates = filters.false_positive_rates
    broadcast_slices = sample.sparkSession.sparkContext.broadcast(filters.slices)

    @F.arrow_udf("double")
    def score_udf(language_ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(
            language_ids.to_pylist(),
            (
                _score_languages(
                    text.as_py(), broadcast_slices.value, false_positive_rates
                )
                for text in texts
            ),
        )
        return pa.array(
            [
                0.0 if scores is None else scores[language_id]
                for language_id, scores in rows
            ],
            pa.float64(),
        )

    text_scores = sample.select(
        "language", score_udf("language", "text").alias("score")
    )
    medians = np.ones(len(filters.languages))
    for language_id, median in (
        text_scores.groupBy("language")
        .agg(F.expr("median(score) FILTER (WHERE score > 0)"))
        .collect()
    ):
        medians[language_id] = median or 1
    return medians


def _select_typical_ngrams(
    ngram_counts: DataFrame, settings: LanguageSettings
) -> DataFrame:
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = F.col("count") / F.col("total")
    return (
        ngram_counts.join(F.broadcast(totals), "language")
        .filter(frequency >= settings.min_share)
        .withColumn("greatest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= settings.dominance * F.col("greatest"))
        .select("language", "gram")
    )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            for hashes in _hash_ngrams(" ".join(texts.to_pylist())):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language_id, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    """Build one language's Bloom filter. The input has at most ``1 / min_share`` n-grams, regardless of corpus size."""
    bits = np.zeros(2**_SLOT_BITS, bool)
    bits[_hashes_to_slots(grams["gram"].to_numpy().view(np.uint64))] = True
    return pa.table(
        {"language": grams["language"][:1], "bitmap": [np.packbits(bits).tobytes()]}
    )


def _score_languages(
    text: str,
    slices: np.ndarray,
    false_positive_rates: np.ndarray,
    without: int | None = None,
) -> np.ndarray | None:
    """Return each language's hit rate corrected for false positives, or None if there are no n-grams or languages."""
    num_ngrams, hits = _count_hits(text, slices, without)
    if not num_ngrams or not len(false_positive_rates):
        return None
    return np.clip(
        (hits[: len(false_positive_rates)] / num_ngrams - false_positive_rates)
        / (1 - false_positive_rates),
        0,
        1,
    )


def _count_hits(
    text: str, slices: np.ndarray, without: int | None
) -> tuple[int, np.ndarray]:
    """Return the text's n-gram count and the number of Bloom filter hits per language.

    N-grams that match the language at index ``without`` are excluded from both counts.
    """
    num_ngrams, hits = 0, np.zeros((len(slices), 8))
    for hashes in _hash_ngrams(text):
        slots = _hashes_to_slots(hashes)
        if without is not None:
            slots = slots[
                :,
                ~(slices[without // 8].take(slots) & (128 >> without % 8)).all(axis=0),
            ]
        num_ngrams += slots.shape[1]
        for slice_hits, filter_slice in zip(hits, slices):
            masks = np.bitwise_and.reduce(filter_slice.take(slots))
            slice_hits += np.bincount(masks, minlength=256) @ _BYTE_TO_BITS
    return num_ngrams, hits.ravel()


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _PROBE_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield batches of n-gram hashes for the lower-cased text, collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return
    symbols = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    step = _NGRAMS_PER_BATCH // _MAX_NGRAM_LENGTH
    for start in range(0, len(symbols), step):
        window = symbols[start : start + step + _MAX_NGRAM_LENGTH - 1].astype(np.uint64)
        hashes_by_length = [window * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes_by_length.append(
                (hashes_by_length[-1][:-1] ^ window[length:]) * _HASH_MULTIPLIER
            )
        unigram_hashes = hashes_by_length[0][:step][window[:step] != ord(" ")]
        yield np.concatenate(
            [unigram_hashes, *(hashes[:step] for hashes in hashes_by_length[1:])]
        )
