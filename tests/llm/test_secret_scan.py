"""Test secret-scanning rules on known examples, and the network with gradient checks and held-out findings.

All credentials in this file are fake test data.
"""

import hashlib
import random
import string
from dataclasses import astuple

import numpy as np
import pytest

from fuelcast.llm import queries
from fuelcast.llm.char_network import (
    CharNetwork,
    fit_platt_scaling,
    sigmoid,
    stack_windows,
    train_phase,
    init_training_state,
    iter_windows,
)
from fuelcast.llm.rows import deterministic_uniform
from fuelcast.llm.secret_scan import (
    DetectorSettings,
    fit_detector,
    list_candidates,
    scan_secrets,
)
from tests.helpers import create_df, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"
FAKE_SECRET = "q7ZpL2xWm9RtB4vKc8NdY3hJ"


def generate_findings(seed, count):
    """Generate labelled findings. Long candidates are separable by their characters, short ones only by context."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        slug = generate_text(rng, 9).replace(" ", "-")
        code = f"{rng.getrandbits(36):09x}7"
        cases = [
            ("", key, True),
            ("", slug, False),
            ("pin ", code, True),
            ("order ", code, False),
            ("", code, False),
        ]
        rows += [
            (
                f"{generate_text(rng, 4)} {prefix}",
                value,
                f" {generate_text(rng, 4)}",
                is_secret,
            )
            for prefix, value, is_secret in cases
        ]
    return rows


def create_findings_df(spark, rows):
    return create_df(
        spark,
        [dict(zip(["before", "candidate", "after", "is_secret"], row)) for row in rows],
        FINDINGS_SCHEMA,
    )


def get_predictions_and_labels(detector, rows):
    thresholds = [detector.threshold(len(row[1])) for row in rows]
    return detector.probabilities([row[:3] for row in rows]) >= thresholds, np.array(
        [row[3] for row in rows]
    )


@pytest.fixture(scope="module")
def detector(spark):
    edge_case_rows = [
        (None, FAKE_SECRET, None, True),
        ("a", None, "b", False),
        ("a", "", "b", True),
        ("a", FAKE_SECRET, "b", None),
    ] * 2
    return fit_detector(
        create_findings_df(spark, generate_findings(1, 600) + edge_case_rows),
        DetectorSettings(steps=300),
    )


def test_network_uses_candidate_and_context(detector):
    predictions, is_secret = get_predictions_and_labels(
        detector, generate_findings(2, 300)
    )
    assert (
        predictions[is_secret].mean() > 0.98 and predictions[~is_secret].mean() < 0.02
    )


def test_threshold_is_lowered_to_meet_min_recall(spark):
    def generate_noisy_findings(seed):
        return [
            (*row[:3], row[3] or index % 25 == 4)
            for index, row in enumerate(generate_findings(seed, 800))
        ]

    detector = fit_detector(
        create_findings_df(spark, generate_noisy_findings(3)),
        DetectorSettings(steps=150, min_recall=0.97),
    )
    predictions, is_secret = get_predictions_and_labels(
        detector, [row for row in generate_noisy_findings(4) if len(row[1]) < 20]
    )
    assert (
        detector.short_threshold < 0.5 == detector.long_threshold
        and predictions[is_secret].mean() > 0.93
    )


def test_training_and_calibration_use_findings_from_all_shards(spark):
    settings = DetectorSettings(40, steps=60)
    rows = generate_findings(9, 100)
    findings_df = create_findings_df(spark, rows)
    full_detector = fit_detector(findings_df, settings)
    predictions, is_secret = get_predictions_and_labels(
        full_detector, generate_findings(10, 100)
    )
    assert (
        predictions[is_secret].mean() > 0.98 and predictions[~is_secret].mean() < 0.02
    )

    is_held_out = deterministic_uniform(settings.seed, "candidate") < settings.held_out
    held_out = {
        (window, row[3])
        for row in findings_df.filter(is_held_out).collect()
        for window in iter_windows(*row[:3])
    }
    windows, labels = zip(*held_out)
    calibration = fit_platt_scaling(
        full_detector.network.logits(stack_windows(windows)), np.array(labels)
    )
    assert (full_detector.slope, full_detector.intercept) == pytest.approx(
        calibration, abs=0.005
    )

    rows.remove(tuple(findings_df.filter(~is_held_out).first()))
    assert not np.array_equal(
        fit_detector(create_findings_df(spark, rows), settings).network.head,
        full_detector.network.head,
    )


def test_training_covers_all_windows_regardless_of_step_count(monkeypatch):
    rows = generate_findings(11, 60)
    seen_windows = set()
    original_gradients = CharNetwork.gradients
    windows = [next(iter_windows(*row[:3])) for row in rows]
    labels = np.array([row[3] for row in rows])

    def spy_on_gradients(network, batch, batch_labels):
        seen_windows.update(map(bytes, batch))
        return original_gradients(network, batch, batch_labels)

    monkeypatch.setattr(CharNetwork, "gradients", spy_on_gradients)
    for phase in range(4):
        train_phase(
            init_training_state(0), stack_windows(windows), labels, 1, 0, phase, 4
        )
    assert seen_windows == set(windows)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(5)
    network = CharNetwork(
        *(params.astype(float) for params in astuple(CharNetwork.random(rng)))
    )
    rows = generate_findings(6, 1)
    windows = stack_windows([next(iter_windows(*row[:3])) for row in rows])
    labels = np.array([row[3] for row in rows])

    def compute_loss():
        return np.logaddexp(0, np.where(labels, -1, 1) * network.logits(windows)).mean()

    for params, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        perturbation = rng.normal(0, 1e-7, params.shape)
        baseline_loss = compute_loss()
        params += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        params -= perturbation


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(7)
    logits = rng.normal(0, 4, 20_000)
    assert fit_platt_scaling(
        logits, rng.random(20_000) < sigmoid(0.5 * logits - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_rule_spans(spark):
    access_key = "AKIA" + "X" * 16
    cases = {
        None: "",
        '🙂 PassWord\' : "abc.def"': "assign:2:22",
        "secret=short api_key=abcdef apikey:abcdef": "assign:13:27,assign:28:41",
        "token=token: abcdefg": "",
        "toKen=abcdefg ſecret=abcdefg token\t=abcdefg": "",
        f"{access_key} {access_key[:-1]}": "access:0:20",
        f"{'a' * 23} {'0f' * 12}G": "hex:24:48",
        f"{'a' * 24}pikey={access_key}": "hex:0:24,assign:23:50,access:30:50",
    }
    report_df = queries.secret_report(
        create_documents_df(spark, cases), create_findings_df(spark, [])
    )
    for row, spans in zip(collect_rows(report_df), cases.values(), strict=True):
        assert (row["spans"], row["base_sha256"]) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_scan_combines_rule_and_network_detections(spark, detector):
    filler = generate_text(random.Random(8), 100_000)
    texts = [f"token={FAKE_SECRET} kaki {FAKE_SECRET}. tuma"] * 2 + [
        f"{filler} {FAKE_SECRET} nu",
        filler.replace(" ", "-")[:4800] + FAKE_SECRET * 2,
    ]
    scanned_df = scan_secrets(
        with_clashing_columns(create_documents_df(spark, texts + EDGE_CASE_TEXTS)),
        detector,
    )
    rows = collect_rows(scanned_df)
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for row in rows
    ]
    assert spans[:2] == [[("assign", 0, 30), ("learned", 36, 60)]] * 2
    assert spans[2:4] == [
        [("learned", len(filler) + 1, len(filler) + 25)],
        [("learned", 0, 4848)],
    ]
    assert not any(spans[4:]) and "Exchange" not in get_physical_plan(scanned_df)
    assert_clashing_columns_unchanged(rows)
    assert scan_secrets(create_documents_df(spark, []), detector).collect() == []


def test_candidates_are_long_or_contain_a_digit(spark):
    candidates_df = list_candidates(
        create_documents_df(
            spark, [None, f"nevertheless v1.2 build-4711. token={FAKE_SECRET}=="]
        )
    )
    actual = candidates_df.select("start", "candidate", "by_rule").collect()
    assert actual == [(18, "build-4711", False), (36, f"{FAKE_SECRET}==", True)]


def test_values_in_credential_context_are_candidates_regardless_of_format(spark):
    cases = {
        'password = "P@ssw0rd!2024"': ["P@ssw0rd!2024"],
        "postgres://admin:CorrectHorseBat@db redis://:p@ss@db ftp://me:a/b@db": [
            "CorrectHorseBat",
            "p@ss",
            "a/b",
        ],
        "secret: pwd: hunter2": ["pwd:", "hunter2"],
        "{'Token': 'two words'} and the password is sésame!": ["two words", "sésame!"],
        'password = "" http://db:80/a pwd: ': [],
    }
    rows = collect_rows(
        list_candidates(create_documents_df(spark, cases)).filter("announced")
    )
    assert [
        [row["candidate"] for row in rows if row["doc_id"] == n]
        for n in range(len(cases))
    ] == [*cases.values()]
