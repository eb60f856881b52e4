"""Test each example query against its reference implementation or expected behavior on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest

from millrace.llm import queries, queries_sql
from tests.llm import plain
from tests.support import assert_equals_sql, assert_same_rows

EXPECTED_SCHEMAS = {
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.token_records: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.quality_sample: "doc_id:bigint,n_tokens:bigint,log_weight:double,rank:bigint,kept:boolean",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
}
REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.archived_pages: queries_sql.WARC_RECORDS_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
}


class Corpus:
    def __init__(self, folder, run_plan):
        self.folder = folder
        self.running = {query: run_plan(query, folder) for query in EXPECTED_SCHEMAS}
        self.texts = self.column("documents", "text")

    def column(self, table_name, column_name):
        arrow_table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    def result(self, query):
        return self.running[query].result().collect()


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def corpus(request, corpus_dirs, run_plan):
    return Corpus(corpus_dirs[request.param], run_plan)


@pytest.fixture(scope="module")
def sample(corpus_dirs, run_plan):
    return Corpus(corpus_dirs["sf0.01"], run_plan)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_has_expected_schema_and_one_row_per_id(corpus, query):
    assert (
        corpus.running[query]
        .result()
        .schema.simpleString()
        .startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    )
    ids = (
        corpus.column("pages", "html")
        if query is queries.archived_pages
        else corpus.texts
    )
    assert sorted(row[0] for row in corpus.result(query)) == sorted(ids)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(corpus, query):
    assert_equals_sql(
        corpus.running[query].result(), REFERENCE_SQL[query], Path(corpus.folder)
    )


def test_source_mix(corpus):
    sources = corpus.column("documents", "source")
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text in corpus.texts.items():
        source_sizes[sources[doc_id]] += len(plain.words(text))
    targets = plain.source_targets(source_sizes)
    for row in corpus.result(queries.source_mix):
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (
            len(plain.words(corpus.texts[row.doc_id])),
            source_sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]))
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_token_records(corpus):
    assert_same_rows(
        corpus.result(queries.token_records), plain.token_records(corpus.texts.items())
    )


def test_near_duplicate_groups(corpus):
    assert_same_rows(
        corpus.result(queries.near_duplicate_groups),
        plain.near_duplicates(corpus.texts, 2),
    )


def test_repeated_bytes(corpus):
    deduplicated = plain.without_repeated_bytes(corpus.texts, 200)
    expected = [
        (doc_id, size, n_removed, len(spans), plain.sha256(retained))
        for doc_id, retained, size, n_removed, spans in deduplicated
    ]
    assert_same_rows(corpus.result(queries.repeated_bytes), expected)


def test_repeated_passages(corpus):
    deduplicated = plain.without_repeated_passages(corpus.texts, 20)
    expected = [
        (doc_id, size, n_removed, plain.sha256(retained.encode()))
        for doc_id, retained, size, n_removed, _ in deduplicated
    ]
    assert_same_rows(corpus.result(queries.repeated_passages), expected)


def test_archived_pages(corpus):
    assert_same_rows(
        corpus.result(queries.archived_pages),
        plain.archived_pages(corpus.column("pages", "html")),
    )


def test_quality_verdicts(corpus):
    for row in corpus.result(queries.quality_verdicts):
        assert row[1:6] == plain.quality_counts(corpus.texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.failed_rules)


def test_language_is_undetermined_only_for_texts_without_letters(corpus):
    known_languages = set(corpus.column("documents", "lang").values()) - {None}
    for row in corpus.result(queries.document_languages):
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.lang_pred in (
            known_languages
            if any(map(str.isalpha, corpus.texts[row.doc_id] or ""))
            else {"und"}
        )
        assert 0 <= row.score <= 1


def test_language_prediction_accuracy_on_held_out_docs(sample):
    true_languages = sample.column("documents", "lang")
    held_out = [
        row for row in sample.result(queries.document_languages) if row.held_out
    ]
    assert mean(row.lang_pred == true_languages[row.doc_id] for row in held_out) > 0.98


def test_flags_exactly_the_docs_containing_benchmark_items(corpus):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        item
        for item in map(normalize_text, corpus.column("benchmark", "text").values())
        if item.count(" ") > 5
    ]
    expected = {
        doc_id
        for doc_id, text in corpus.texts.items()
        if any(map(normalize_text(text).__contains__, items))
    }
    assert {
        row.doc_id for row in corpus.result(queries.benchmark_leaks) if row.contaminated
    } == expected


@pytest.mark.parametrize("query", [queries.quality_sample, queries.quality_verdicts])
def test_filters_keep_high_quality_docs_and_drop_low_quality_docs(sample, query):
    labels = sample.column("labels", "quality")
    eligible_rows = [
        row
        for row in sample.result(query)
        if len(plain.words(sample.texts[row.doc_id])) >= 50
    ]
    assert mean(row.kept for row in eligible_rows if labels.get(row.doc_id) == 1) > 0.97
    assert mean(row.kept for row in eligible_rows if labels.get(row.doc_id) == 0) < 0.1


def test_resampling_keeps_unlabelled_docs_that_pass_quality_rules(sample):
    labels = sample.column("labels", "quality")
    passing_ids = {
        row.doc_id
        for row in sample.result(queries.quality_verdicts)
        if row.kept and row.doc_id not in labels
    }
    assert (
        mean(
            row.kept
            for row in sample.result(queries.quality_sample)
            if row.doc_id in passing_ids
        )
        > 0.99
    )
