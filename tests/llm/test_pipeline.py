"""Test the pipeline stages end to end, from raw documents to token records."""

from collections import Counter

import pytest

import corpus_pipeline
from millrace.frames import run_concurrently
from millrace.llm.tables import checkpoint_to_parquet
from tests.llm import plain
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    make_text_df,
    write_tables,
)
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCS = {key: generate_text(key, 300) for key in range(200)} | {
    200: generate_text("long", 30_000)
}
LOW_QUALITY_DOCS = {
    key: generate_text(key, 300).replace(" ", "### ") for key in range(300, 340)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: apply_random_edits(CLEAN_DOCS[2], 0, 2)}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 200)} {BENCHMARK_ITEM}"}


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    ]
    return write_tables(
        tmp_path_factory.mktemp("pipeline"),
        {"labels": labels, "benchmark": [(1, BENCHMARK_ITEM)]},
    )


@pytest.fixture(scope="module")
def docs(spark):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | {600: None, 601: "", None: generate_text("no id", 300)}
    )
    rows = [
        (doc_id, text, None, ["a", "b", "c", None][(doc_id or 0) % 4], None)
        for doc_id, text in texts.items()
    ]
    return make_text_df(spark, rows + rows[:2], DOCUMENT_SCHEMA)


def test_each_stage_drops_exactly_the_expected_documents(spark, docs, side_tables):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint_to_parquet(stage(spark, results[-1], side_tables), name)
        )
    _, filtered, deduplicated, decontaminated, mixed, tokenized = results
    for result, texts in [
        (filtered, CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS),
        (deduplicated, CLEAN_DOCS | CONTAMINATED_DOCS),
        (decontaminated, CLEAN_DOCS),
    ]:
        assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert_same_rows(result.select("doc_id", "text"), texts.items())

    source_sizes, sampled_sizes = Counter(), Counter()
    for word_counts, result in [(source_sizes, decontaminated), (sampled_sizes, mixed)]:
        for row in result.collect():
            word_counts[row.source] += len(plain.words(row.text))
    assert mixed.schema == decontaminated.schema
    assert sampled_sizes == {
        source: pytest.approx(float(n), abs=0.5)
        for source, n in plain.source_targets(source_sizes).items()
    }
    assert_same_rows(
        tokenized, plain.token_records(mixed.select("doc_id", "text").collect())
    )


def test_downstream_stages_handle_edge_case_rows(spark, docs, side_tables):
    def make_id_count_job(stage):
        return lambda: Counter(
            row.doc_id for row in stage(spark, docs, side_tables).collect()
        )

    jobs = [make_id_count_job(stage) for _, stage in corpus_pipeline.STAGES[1:]]
    deduplicated, decontaminated, mixed, tokenized = run_concurrently(spark, jobs)
    assert deduplicated == Counter(
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *CONTAMINATED_DOCS, 600, 601]
    )
    assert decontaminated == Counter(
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, 600, 601]
    )
    assert max(mixed.values()) == 2 and not {None, 600, 601} & set(mixed)
    assert tokenized == Counter(
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            600,
            601,
            0,
            1,
        ]
    )


def test_empty_input_produces_no_records(spark, corpus_dirs):
    result = corpus_pipeline.run(spark, corpus_dirs["empty"])
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
