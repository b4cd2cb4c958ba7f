"""Test language identification for held-out accuracy and data leakage."""

import random
import string
import zlib
from itertools import accumulate

import numpy as np
import pytest

from fuelcast.llm import queries
from fuelcast.llm.language import (
    LanguageFilters,
    LanguageSettings,
    identify_languages,
    filter_by_language,
    fit_language_filters,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    create_documents_df,
    write_documents_dir,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def generate_labelled_documents(count=90):
    rng = random.Random(2)
    langs = ["aa", "aa", "bb", "cc"] * count
    return [
        {"doc_id": n, "text": generate_text(rng, 60, lang), "lang": lang}
        for n, lang in enumerate(langs[:count])
    ]


def predictions(spark, texts, filters):
    rows = collect_rows(
        identify_languages(create_documents_df(spark, texts), filters).orderBy("doc_id")
    )
    return [(row["language"]["lang_pred"], row["language"]["score"]) for row in rows]


def generate_large_alphabet_texts(count, num_words):
    """Generate texts in a synthetic language with a 3,000-character alphabet and Zipf-distributed words."""
    rng = random.Random(7)
    alphabet = [chr(0x4E00 + n) for n in range(3000)]
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(20_000)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(vocabulary) + 1)))
    return [
        "".join(rng.choices(vocabulary, cum_weights=cum_weights, k=num_words))
        for _ in range(count)
    ]


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = collect_rows(queries.language_predictions(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_sources_and_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    corrupted_rows = [
        row
        | {"source": "other"}
        | ({"lang": "zz"} if is_held_out(row["doc_id"]) else {})
        for row in generate_labelled_documents()
    ]
    data_dirs = [
        write_documents_dir(tmp_path_factory.mktemp("labels"), rows)
        for rows in (generate_labelled_documents(), corrupted_rows)
    ]
    assert_same_rows(
        *(
            collect_rows(queries.language_predictions(spark, data_dir))
            for data_dir in data_dirs
        )
    )


def test_handles_edge_case_texts_and_label_noise(spark):
    rng = random.Random(3)
    noisy_rows = [
        {"text": generate_text(rng, 60, "cc"), "lang": "aa"},
        {"text": None, "lang": "bb"},
        {"text": "xq", "lang": None},
    ]
    filters = fit_language_filters(
        create_documents_df(spark, generate_labelled_documents() + noisy_rows * 50),
        LanguageSettings(sample_documents=40),
    )
    mixed_language_text = (
        f"{generate_text(rng, 90_000, 'aa')} {generate_text(rng, 200_000, 'cc')}"
    )
    texts = [
        None,
        "",
        "12 ½ ?!",
        "漢字",
        generate_text(rng, 8, "bb").upper(),
        mixed_language_text,
    ]
    actual = predictions(spark, texts, filters)
    assert actual[:4] == [("und", 0.0), ("und", 0.0), ("und", 0.0), ("aa", 0.0)]
    assert [lang for lang, _ in actual[4:]] == ["bb", "cc"] and actual[4][1] > 0.8

    docs_df = with_clashing_columns(
        create_documents_df(spark, [*texts[:3], "漢字かな" * 9, texts[4], texts[4]]),
        "language",
    )
    filtered_rows = collect_rows(filter_by_language(docs_df, filters))
    assert (
        sorted(row["doc_id"] for row in filtered_rows) == [4, 5]
        and list(filtered_rows[0]) == docs_df.columns
    )
    assert_clashing_columns_unchanged(filtered_rows, "language")
    assert filter_by_language(docs_df, filters, wanted=["cc"]).count() == 0


@pytest.mark.parametrize(("count", "words"), [(50, 150), (1500, 150), (1, 200_000)])
def test_filter_retains_clean_texts_in_large_alphabet_language(spark, count, words):
    rng = random.Random(8)
    *training_texts, unseen_text = generate_large_alphabet_texts(count + 1, words)
    mixed_script_text = f"{unseen_text[:250]} {generate_text(rng, 20)}"
    # Synthetic noise: random characters from both scripts and from a script absent from the training data.
    alphabets = [
        [chr(0x4E00 + n) for n in range(20_000)],
        string.ascii_lowercase + " ",
        "αβγδε ",
    ]
    noise_texts = ["".join(rng.choices(alphabet, k=400)) for alphabet in alphabets]
    clean_rows = (
        generate_labelled_documents()
        + [{"text": text, "lang": "dd"} for text in training_texts]
        + [{"text": unseen_text}, {"text": mixed_script_text}]
    )
    docs_df = create_documents_df(spark, clean_rows + noise_texts)
    filters = fit_language_filters(docs_df)

    def get_retained_texts(languages=None):
        return {
            row["text"]
            for row in collect_rows(filter_by_language(docs_df, filters, languages))
        }

    assert len(get_retained_texts() ^ {row["text"] for row in clean_rows}) == 0
    assert (
        len(
            get_retained_texts(["dd"])
            ^ {*training_texts, unseen_text, mixed_script_text}
        )
        == 0
    )


def test_supports_more_than_eight_languages(spark):
    rng = random.Random(4)
    alphabets = {
        f"l{n:02}": string.ascii_lowercase[2 * n : 2 * n + 3] + " " for n in range(11)
    }
    training_rows = [
        {"text": "".join(rng.choices(alphabet, k=900)), "lang": lang}
        for lang, alphabet in alphabets.items()
    ]
    unseen_texts = [
        "".join(rng.choices(alphabet, k=60)) for alphabet in alphabets.values()
    ]
    assert [
        lang
        for lang, _ in predictions(
            spark,
            unseen_texts,
            fit_language_filters(create_documents_df(spark, training_rows)),
        )
    ] == list(alphabets)


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    filters = fit_language_filters(
        create_documents_df(
            spark, [row for row in generate_labelled_documents() if row["lang"] == "aa"]
        )
    )
    saturated_bits = (
        np.random.default_rng(5).random(filters.slices.shape) < 0.9
    ).astype(np.uint8) << 6
    combined_filters = LanguageFilters(
        ("aa", "noise"),
        filters.slices | saturated_bits,
        np.append(filters.false_positive_rates, 0.9**2),
    )
    rng = random.Random(6)
    noisy_text = generate_text(rng, 400) + "".join(
        rng.choices("bcdefghlopqrsvwxyz", k=2000)
    )
    ((lang, score),) = predictions(spark, [noisy_text], combined_filters)
    assert lang == "aa" and score < 0.9**2


def test_predicts_undetermined_without_training_labels(spark):
    filters = fit_language_filters(create_documents_df(spark, []))
    assert predictions(spark, ["kaki"], filters) == [("und", 0.0)]
    assert filter_by_language(create_documents_df(spark, []), filters).count() == 0
