"""Secret detection in text, using regex rules for well-known formats and a trained network for the rest.

A candidate is a run of key characters that is long or contains a digit, a value following a credential keyword,
or the password in a URL's ``user:password@``. A character-level network scores each candidate in context, and it is
reported if its calibrated probability reaches a threshold. Short and long candidates have separate thresholds, each
tuned to a minimum recall on the held-out secrets. The scan requires no shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fuelcast.errors import ConfigurationError
from fuelcast.llm.batches import iter_bounded_slices
from fuelcast.llm.char_network import (
    CONTEXT_LENGTH,
    CharNetwork,
    fit_platt_scaling,
    sigmoid,
    stack_windows,
    train_phase,
    init_training_state,
    iter_windows,
)
from fuelcast.llm.rows import deterministic_uniform, sanitize_text
from fuelcast.workspace import materialize

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"

# Rule patterns: an assignment to a credential keyword, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

_LONG_CANDIDATE_LENGTH = 20
_KEY_CHAR_CLASS = "[A-Za-z0-9+/_.-]"
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{8}})(?={_KEY_CHAR_CLASS}{{{_LONG_CANDIDATE_LENGTH}}}|{_KEY_CHAR_CLASS}*[0-9]){_KEY_CHAR_CLASS}{{8,}}(?<!\.)={{0,2}}"
)

# Free-form values: assigned to a credential keyword, following a password keyword, or in a URL's userinfo.
_PASSWORD_PATTERN = "pass(?:word|wd|phrase)|pwd"
_CREDENTIAL_PATTERN = f"{_PASSWORD_PATTERN}|pass|secret|token|credentials?|(?:api|access|private|secret)[_-]?key"
_VALUE_PATTERN = r"""(?:"((?:\\.|[^"\\\n])*)"|'((?:\\.|[^'\\\n])*)'|(\S*[^\s.,;]))"""
_KEYWORD_VALUE_PATTERNS = (
    re.compile(
        rf"""(?ai:{_CREDENTIAL_PATTERN})["']?[ \t]*(?>:=|=>|[:=])\s*{_VALUE_PATTERN}"""
    ),
    re.compile(
        rf"(?ai:(?:{_PASSWORD_PATTERN})(?: is:?)?)[ \t]+(?![:=]){_VALUE_PATTERN}"
    ),
)
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/]*:([^\s/]+|(?:(?!://)[^\s@])+)@")
# Prefilter: every credential keyword contains one of these, and substring checks are much faster than re.I searches.
_CREDENTIAL_KEYWORDS = ("pass", "pwd", "secret", "token", "credential", "key")

_SPANS_DDL = "array<struct<kind: string, start: long, end: long, probability: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_FINDINGS_DDL = "array<struct<start: long, before: string, candidate: string, after: string, by_rule: boolean, announced: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
        "by_rule": pa.bool_(),
    }
    | {"announced": pa.bool_()}
)
_TEXT_BYTES_PER_BATCH = 2**20
_CANDIDATES_PER_BATCH = 2048
_AVERAGING_ROUNDS = 12
# Number of bins per unit of logit in the histogram of held-out windows.
_LOGIT_STEPS = 64

Span = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings. The network is trained on all windows, in shards of about ``shard_windows`` per class.

    Each shard is read in full, in at least ``steps`` batches. The ``held_out`` fraction is reserved for calibration.
    Each threshold is 0.5, or lower if needed to reach ``min_recall`` on the held-out secrets.
    """

    shard_windows: int = 20_000
    steps: int = 600
    held_out: float = 0.25
    min_recall: float = 0.98
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_recall <= 1 and 0 < self.held_out < 1):
            raise ConfigurationError(
                "min_recall must lie in (0, 1] and held_out in (0, 1)."
            )
        if self.shard_windows < 1:
            raise ConfigurationError("shard_windows must be positive.")


@dataclass(frozen=True)
class SecretDetector:
    """A trained network with its calibration parameters and decision thresholds for short and long candidates."""

    network: CharNetwork
    slope: float
    intercept: float
    short_threshold: float
    long_threshold: float

    def probabilities(self, candidates: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the maximum calibrated probability over the windows of each (before, candidate, after) tuple."""
        windows = [list(iter_windows(*candidate)) for candidate in candidates]
        logits = self.network.logits(
            stack_windows([window for group in windows for window in group])
        )
        offsets = np.cumsum([0, *map(len, windows[:-1])])
        return np.maximum.reduceat(
            sigmoid(self.slope * logits + self.intercept), offsets
        )

    def threshold(self, length: int) -> float:
        """Return the decision threshold for a candidate of ``length`` characters."""
        return (
            self.long_threshold
            if length >= _LONG_CANDIDATE_LENGTH
            else self.short_threshold
        )


def list_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate for labelling: ``doc_id``, ``start``, ``before``, ``candidate`` and ``after``.

    ``by_rule`` flags candidates fully covered by the regex rules, and ``announced`` flags those inside a
    credential keyword's value or a URL password.
    """

    def extract_findings(text: str) -> list[tuple]:
        rule_mask = _build_coverage_mask(text, _find_rule_spans(text))
        credential_mask = _build_coverage_mask(
            text, [(LEARNED_KIND, *span, None) for span in _find_credential_spans(text)]
        )
        return [
            (
                start,
                *_extract_with_context(text, start, end),
                bool(rule_mask[start:end].all()),
                bool(credential_mask[start:end].all()),
            )
            for start, end in _find_candidate_spans(text)
        ]

    @F.arrow_udf(_FINDINGS_DDL)
    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_findings(text.as_py()) for text in texts],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return docs.select("doc_id", F.inline(find_candidates(sanitize_text())))


def fit_detector(
    findings: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> SecretDetector | None:
    """Train and calibrate a detector on all rows of ``before``, ``candidate``, ``after`` and ``is_secret``.

    Rows without a candidate or label are ignored, null context is treated as empty, and duplicates count once.
    Returns None unless the training and held-out splits each contain both secrets and non-secrets.
    """
    windows = materialize(_build_labelled_windows(findings, settings))
    class_counts = windows.groupBy("held_out", "is_secret").count().collect()
    if len(class_counts) < 4:
        return None
    train_counts = {
        is_secret: count for held_out, is_secret, count in class_counts if not held_out
    }
    network = _fit_network(windows.filter("NOT held_out"), train_counts, settings)
    logits, labels, is_long, counts = _build_logit_histogram(
        network, windows.filter("held_out")
    )
    slope, intercept = fit_platt_scaling(logits, labels, counts)
    # Lower bound on the probability of any window in each logit bin.
    probabilities = sigmoid(
        slope * logits + intercept - abs(slope) / (2 * _LOGIT_STEPS)
    )

    def select_threshold(secret_mask: np.ndarray) -> float:
        bins = np.flatnonzero(secret_mask if secret_mask.any() else labels)
        bins = bins[probabilities[bins].argsort()]
        cumulative_counts = counts[bins].cumsum()
        max_false_negatives = math.floor(
            (1 - settings.min_recall) * (cumulative_counts[-1] - 1)
        )
        return min(
            0.5, float(probabilities[bins[cumulative_counts > max_false_negatives][0]])
        )

    return SecretDetector(
        network,
        slope,
        intercept,
        select_threshold(labels & ~is_long),
        select_threshold(labels & is_long),
    )


def scan_secrets(
    docs: DataFrame, detector: SecretDetector | None, output_col: str = "secrets"
) -> DataFrame:
    """Scan the full ``text`` and add ``output_col``: spans with ``kind``, ``start``, ``end`` and ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then in ``RULE_KINDS``
    order, with learned spans last. Rule spans are always included and have a null probability; the network
    adds spans they do not cover. Without a detector, only the rules apply. Null or empty text yields no spans,
    and duplicate rows yield identical spans.
    """

    @F.arrow_udf(_SPANS_DDL)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_bounded_slices(batches, _TEXT_BYTES_PER_BATCH):
            yield pa.array(
                _scan(texts.to_pylist(), detector), pa.list_(_SPAN_ARROW_TYPE)
            )

    return docs.withColumn(output_col, scan_batches(sanitize_text()))


def _scan(texts: list[str], detector: SecretDetector | None) -> list[list[Span]]:
    spans = [_find_rule_spans(text) for text in texts]
    if detector is not None:
        coverage_masks = [
            _build_coverage_mask(text, text_spans)
            for text, text_spans in zip(texts, spans)
        ]
        candidates = (
            (row, *span)
            for row, text in enumerate(texts)
            for span in _find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATES_PER_BATCH):
            probabilities = detector.probabilities(
                [
                    _extract_with_context(texts[row], start, end)
                    for row, start, end in batch
                ]
            )
            for (row, start, end), probability in zip(batch, probabilities.tolist()):
                if (
                    probability >= detector.threshold(end - start)
                    and not coverage_masks[row][start:end].all()
                ):
                    spans[row].append((LEARNED_KIND, start, end, probability))
                    coverage_masks[row][start:end] = True
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of all candidates, sorted by start with enclosing spans first."""
    spans = {match.span() for match in _CANDIDATE_PATTERN.finditer(text)}.union(
        _find_credential_spans(text)
    )
    return sorted(spans, key=lambda span: (span[0], -span[1]))


def _has_credential_keyword(text: str) -> bool:
    lowered = text.lower()
    return any(keyword in lowered for keyword in _CREDENTIAL_KEYWORDS)


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in (
        (*_KEYWORD_VALUE_PATTERNS, _URL_PASSWORD_PATTERN)
        if _has_credential_keyword(text)
        else (_URL_PASSWORD_PATTERN,)
    ):
        position = 0
        while match := pattern.search(text, position):
            start, end = match.span(match.lastindex)
            if text[start:end].strip():
                yield start, end
            # Rescan the end of the value, which may contain the keyword for the next match.
            position = max(start, end - CONTEXT_LENGTH)


def _find_rule_spans(text: str) -> list[Span]:
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if _has_credential_keyword(text) else ()
    )
    valid_assignments = (
        match for match in assignments if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        RULE_KINDS,
        (
            valid_assignments,
            _ACCESS_KEY_PATTERN.finditer(text),
            _HEX_PATTERN.finditer(text),
        ),
    )
    return [
        (kind, *match.span(), None)
        for kind, matches in matches_by_kind
        for match in matches
    ]


def _build_coverage_mask(text: str, spans: list[Span]) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        mask[start:end] = True
    return mask


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[max(0, start - CONTEXT_LENGTH) : start],
        text[start:end],
        text[end : end + CONTEXT_LENGTH],
    )


def _build_labelled_windows(
    findings: DataFrame, settings: DetectorSettings
) -> DataFrame:
    """Return the distinct windows of the labelled findings, keeping all windows of a candidate in the same split."""

    @F.arrow_udf("array<binary>")
    def extract_windows(
        before: pa.Array, candidate: pa.Array, after: pa.Array
    ) -> pa.Array:
        rows = zip(before.to_pylist(), candidate.to_pylist(), after.to_pylist())
        return pa.array(
            [list(iter_windows(*row)) for row in rows], pa.list_(pa.binary())
        )

    windows = findings.filter("is_secret IS NOT NULL").select(
        F.explode(
            extract_windows(
                sanitize_text("before"),
                sanitize_text("candidate"),
                sanitize_text("after"),
            )
        ).alias("window"),
        "is_secret",
        (deterministic_uniform(settings.seed, "candidate") < settings.held_out).alias(
            "held_out"
        ),
        (F.length("candidate") >= _LONG_CANDIDATE_LENGTH).alias("long"),
    )
    return windows.distinct()


def _fit_network(
    windows: DataFrame, class_counts: dict[bool, int], settings: DetectorSettings
) -> CharNetwork:
    """Train a network replica on each shard, and average the replicas after every phase (local SGD)."""
    buckets_per_class = {
        is_secret: math.ceil(count / settings.shard_windows)
        for is_secret, count in class_counts.items()
    }
    num_phases = _AVERAGING_ROUNDS if max(buckets_per_class.values()) > 1 else 1

    def train_shard(state: list[np.ndarray], phase: int, shard: Row) -> list:
        examples = stack_windows([shard.windows]), np.frombuffer(shard.labels, bool)
        trained_state = train_phase(
            state,
            *examples,
            settings.steps,
            settings.seed + shard.shard,
            phase,
            num_phases,
        )
        return [1, *(tensor.astype(np.float64) for tensor in trained_state)]

    state, shards = init_training_state(settings.seed), _build_training_shards(
        windows, buckets_per_class
    ).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for phase in range(num_phases):
            replicas = shards.map(partial(train_shard, state, phase))
            num_replicas, *sums = replicas.treeReduce(
                lambda acc, replica: [a + b for a, b in zip(acc, replica)]
            )
            state = [(total / num_replicas).astype(np.float32) for total in sums]
    finally:
        shards.unpersist()
    return CharNetwork(*(tensor[0] for tensor in state))


def _build_training_shards(
    windows: DataFrame, buckets_per_class: dict[bool, int]
) -> DataFrame:
    """Return one row per shard, holding one hash bucket per class. Minority-class buckets are reused across shards."""

    def serialize_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("window", "ascending"), ("is_secret", "ascending")])
        window_bytes = b"".join(table["window"].to_pylist())
        labels = bytes(table["is_secret"].to_pylist())
        return pa.table(
            {"shard": table["shard"][:1], "windows": [window_bytes], "labels": [labels]}
        )

    num_shards = max(buckets_per_class.values())
    num_buckets = F.when(F.col("is_secret"), buckets_per_class[True]).otherwise(
        buckets_per_class[False]
    )
    shard = F.explode(
        F.sequence(
            F.pmod(F.hash("window"), num_buckets), F.lit(num_shards - 1), num_buckets
        )
    )
    sharded = windows.select(
        "window", "is_secret", shard.alias("shard")
    ).repartitionById(num_shards, "shard")
    return sharded.groupBy("shard").applyInArrow(
        serialize_shard, "shard int, windows binary, labels binary"
    )


def _build_logit_histogram(
    network: CharNetwork, windows: DataFrame
) -> list[np.ndarray]:
    """Return a histogram of network scores as arrays of binned logit, label, long-candidate flag and window count."""

    @F.arrow_udf("double")
    def compute_binned_logits(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(
                network.logits(stack_windows(batch.to_pylist())).astype(float)
                * _LOGIT_STEPS
            )
            / _LOGIT_STEPS
        )

    scored = windows.select(
        compute_binned_logits("window").alias("logit"), "is_secret", "long"
    )
    counts = scored.groupBy(*scored.columns).count().toArrow()
    return [
        column.to_numpy()
        for column in counts.sort_by(
            [(name, "ascending") for name in scored.columns]
        ).columns
    ]
