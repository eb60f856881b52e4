"""Test quality rules, importance resampling, language identification and decontamination. All texts are synthetic."""

import math
import re
from itertools import product

import numpy as np
import pytest

from millrace.frames import local_frame
from millrace.llm.decontamination import find_matches, flag_contaminated
from millrace.llm.importance import gumbel_top_k, importance_weights, select_by_labels
from millrace.llm.language import fit_languages, identify_languages, viterbi
from millrace.llm.quality_rules import Rule, apply_rules
from tests.llm.corpora import generate_text, make_text_df
from tests.support import assert_same_rows, get_physical_plan

ENGLISH = "the weather is warm and the children play in the garden while their mother reads the paper"
GERMAN = "das wetter ist schön und die kinder spielen im garten während ihre mutter die zeitung liest"
RUSSIAN = "погода тёплая и дети играют в саду пока их мама читает газету"

QUESTION_TEMPLATE = "{0} walks {2} {3} to the old mill and meets {1}. How far has {0} walked when {1} turns back after {4} {3}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Anna", "Ben", 12, "miles", 3)


def test_apply_rules_reports_failed_rules_for_every_row(spark):
    clean_text = generate_text(1, 100)
    lines = [generate_text(seed, 10) for seed in range(10)]
    cases = [
        (clean_text, []),
        (clean_text, []),
        (generate_text(1, 49), ["n_words"]),
        (f"{clean_text} {'#' * 11}", ["symbol_ratio"]),
        (f"{clean_text} {'x' * 900}", ["mean_word_length"]),
        (clean_text.replace(" ", "q "), ["stop_word_ratio"]),
        (f"{clean_text} {generate_text(1, 60)}", ["repeat_word_ratio"]),
        (clean_text + "\nmenu" * 4, ["dup_line_ratio"]),
        ("\n".join(f" - {line}" for line in lines), ["bullet_line_ratio"]),
        ("\n".join(f"{line}… " for line in lines), ["ellipsis_line_ratio"]),
        (None, ["n_words", "mean_word_length", "stop_word_ratio"]),
    ]
    result = apply_rules(make_text_df(spark, [(None, text) for text, _ in cases]))
    assert_same_rows(
        result.select("failed_rules", "kept"),
        [(failed, not failed) for _, failed in cases],
    )


def test_rules_run_in_one_pass_without_python_udfs_even_when_filtered(
    spark, corpus_dirs
):
    docs = spark.read.parquet(f"{corpus_dirs['awkward']}/documents.parquet")
    filtered = apply_rules(docs, [Rule("n_words", 2, 2)]).filter("kept")
    assert filtered.count() == 1 and apply_rules(docs, []).filter("NOT kept").isEmpty()
    assert (
        not re.search("Exchange|Python|Arrow", get_physical_plan(filtered))
        and get_physical_plan(filtered).count("sort_array") == 1
    )


def test_resampling_keeps_unlabelled_high_quality_docs_and_drops_low_quality_docs(
    spark,
):
    noise_fns = [
        lambda word: f"{word}$$$",
        lambda word: f"{word} " * 6,
        lambda word: f"{word} |",
    ]
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(600)}
    noisy_texts = {
        doc_id: " ".join(map(noise_fns[doc_id % 3], texts[doc_id].split()))
        for doc_id in range(0, 600, 5)
    }
    labels = [(doc_id, int(doc_id not in noisy_texts)) for doc_id in range(300)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 0),
        (600, 1),
    ]
    rows = [
        *(texts | noisy_texts).items(),
        (7, texts[7]),
        (None, "stray"),
        (600, None),
        (601, " "),
    ]
    docs = make_text_df(spark, rows)
    labels = local_frame(spark, labels, "doc_id long, quality int")
    sampled = select_by_labels(docs, labels)
    assert_same_rows(
        sampled.filter("kept").select("doc_id"), zip(texts.keys() - noisy_texts.keys())
    )
    assert_same_rows(sampled.select("rank"), zip(range(1, 603)))
    assert_same_rows(select_by_labels(docs.repartition(5), labels), sampled)
    assert select_by_labels(docs, labels.limit(0)).filter("kept").count() == 600


def test_sampling_is_proportional_to_importance_weights(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'even', 'odd') AS text"
    )
    target_docs = docs.filter("doc_id % 2 = 0 OR doc_id % 6 = 1")
    sampled = gumbel_top_k(importance_weights(docs, target_docs), 2000).filter("kept")
    (low_log_weight, n_low), (high_log_weight, n_high) = sorted(
        sampled.groupBy("log_weight").count().collect()
    )
    assert n_low + n_high == 2000 and math.exp(
        high_log_weight - low_log_weight
    ) == pytest.approx(3, rel=0.02)
    assert n_high / n_low == pytest.approx(
        math.exp(high_log_weight - low_log_weight), rel=0.15
    )


def test_viterbi_finds_optimal_path_for_every_sequence():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 6, 0, 5, 2])
    scores = rng.normal(size=(3, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    for seq_scores, path in zip(
        np.split(scores, offsets, axis=1),
        np.split(viterbi(scores, lengths, 0.8), offsets),
    ):

        def score_path(states, seq_scores=seq_scores):
            return sum(
                seq_scores[state, step] for step, state in enumerate(states)
            ) - 0.8 * np.count_nonzero(np.diff(states))

        assert score_path(path) == pytest.approx(
            max(map(score_path, product(range(3), repeat=len(path))))
        )


def test_identifies_language_spans_in_multilingual_text(spark):
    examples = [("en", ENGLISH), ("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)]
    examples += [(None, "x"), ("xx", "1"), ("de", None)]
    model = fit_languages(make_text_df(spark, examples, "lang string, text string"))
    assert model.languages == ["en", "de", "ru"]
    cases = [
        (
            f"{ENGLISH} {GERMAN} 2024 {GERMAN.upper()}",
            "de",
            [(0, 17, "en"), (17, 50, "de")],
        ),
        (f"{ENGLISH} zeitung {ENGLISH}", "en", [(0, 35, "en")]),
        (
            f"{ENGLISH} ЩЮЖ {ENGLISH}",
            "en",
            [(0, 17, "en"), (17, 18, "ru"), (18, 35, "en")],
        ),
        ("ქართული", "en", [(0, 1, "en")]),
        *((text, "und", []) for text in (None, "", "12 + 3 = ½ ́")),
    ]
    docs = make_text_df(spark, [(None, text) for text, *_ in cases])
    predictions = identify_languages(docs, model)
    assert_same_rows(
        predictions.select("lang_pred", "spans"), [case[1:] for case in cases]
    )
    assert predictions.filter("size(spans) = 1").first().score == pytest.approx(1 / 3)
    untrained_model = fit_languages(make_text_df(spark, [], "lang string, text string"))
    assert_same_rows(
        identify_languages(docs, untrained_model).distinct(), [(None, "und", 0.0, [])]
    )


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_flags_question_variants_only_when_substitutions_are_consistent(
    spark, broadcast_windows
):
    inconsistent_question = (
        QUESTION_TEMPLATE.replace("has {0}", "has Dora")
        .replace("when {1}", "when Eli")
        .format("Kim", "Lee", 7, "km", 2)
    )
    texts = {
        1: f"{generate_text(1, 50)} {ORIGINAL_QUESTION} {generate_text(2, 50)}",
        2: QUESTION_TEMPLATE.format("Chidi", "Mei", "1,250.5", "meters", "two"),
        3: ORIGINAL_QUESTION.upper().replace(" ", " *\n"),
        4: inconsistent_question,
        5: QUESTION_TEMPLATE.format("Kim", "Kim", 7, "km", 2),
        6: "Say, what is the capital of Peru, again?",
        7: "Nobody goes to the old mill and meets anyone. 1 2 3 4 5 6 7 8 9 10",
        8: None,
    }
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, "What is the capital of Chad?"),
        (3, "9 8 7 6 5 4 3 2 1 0"),
        (4, None),
    ]
    benchmark = make_text_df(spark, items, "item_id long, text string")
    docs = make_text_df(
        spark, [*texts.items(), (1, texts[1]), (None, ORIGINAL_QUESTION)]
    )
    flagged = flag_contaminated(docs, benchmark, broadcast_windows=broadcast_windows)
    expected_matches = {1: ([1], 0), 2: ([1], 8), 3: ([1], 0), 6: ([2], 1)}
    expected = [
        (doc_id, doc_id in expected_matches, *expected_matches.get(doc_id, ([], 0)))
        for doc_id in texts
    ]
    assert_same_rows(flagged.drop("n_matched"), expected)
    assert not re.search("Python|Arrow", get_physical_plan(flagged))
    inconsistent_matches = find_matches(make_text_df(spark, texts), benchmark).filter(
        "NOT is_consistent"
    )
    assert_same_rows(inconsistent_matches.select("doc_id"), [(4,), (5,)])


def get_contaminated_ids(spark, texts, items, **options):
    benchmark = make_text_df(spark, list(enumerate(items)), "item_id long, text string")
    flagged = flag_contaminated(make_text_df(spark, texts), benchmark, **options)
    return {row.doc_id for row in flagged.filter("contaminated").collect()}


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_slot_heavy_items_require_verbatim_match(spark, broadcast_windows):
    numbers_item = "Sort 12, 45, 3, 78, 23, 9, 56, 34, 67, 1, 90, 15, 42"
    cities_item = (
        "Order Lima, Oslo, Cairo, Quito, Hanoi, Accra, Sofia, Dakar, Riga by size"
    )
    texts = {
        1: f"{generate_text(1, 30)} {numbers_item} {generate_text(2, 30)}",
        2: f"{generate_text(3, 30)} {cities_item}",
        3: "Sort 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 1597",
        4: "Order Bern, Doha, Kyiv, Male, Apia, Suva, Rome, Baku, Juba by size",
    }
    assert get_contaminated_ids(
        spark, texts, [numbers_item, cities_item], broadcast_windows=broadcast_windows
    ) == {1, 2}


def test_slots_match_multiword_values(spark):
    variant = QUESTION_TEMPLATE.format(
        "Mary Jane", "Jean-Luc Okafor", "two hundred fifty", "meters", "twenty-five"
    )
    assert get_contaminated_ids(
        spark,
        {1: variant, 2: f"If {variant}", 3: generate_text(1, 99)},
        [ORIGINAL_QUESTION],
    ) == {1, 2}
    assert get_contaminated_ids(
        spark, {1: ORIGINAL_QUESTION, 2: variant.lower(), 3: variant.upper()}, [variant]
    ) == {1, 2, 3}


def test_flags_title_case_copies_without_treating_capitalized_words_as_slots(spark):
    short_question = "What is the length of the river?"
    texts = {
        1: ORIGINAL_QUESTION.title(),
        2: short_question.title(),
        3: "What is the Bank of the West?",
    }
    assert get_contaminated_ids(spark, texts, [ORIGINAL_QUESTION, short_question]) == {
        1,
        2,
    }


def test_flags_copies_with_adjacent_or_line_wrapped_names(spark):
    item = (
        "Which of Anna, Ben and Mary Jane came first, if Dora, Eli and Kim came last?"
    )
    texts = {
        1: item.replace(",", ""),
        2: item.replace(" ", "\r\n"),
        3: "Anna Ben " * 50_000,
        4: "two-" * 100_000,
    }
    assert get_contaminated_ids(spark, texts, [item]) == {1, 2}
