"""Compare job results on the sample tables with naive reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    append_tables,
    sample_data_dir,
)
from waybook.llm import queries


@pytest.fixture(scope="module")
def folder():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pq.read_table(folder / "documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def pages(folder):
    return pq.read_table(folder / "pages.parquet").to_pandas()


def collect_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def test_source_mix_preserves_corpus_size(spark, folder, docs):
    mix_plan = collect_by_doc_id(queries.source_mix(spark, folder))
    assert list(mix_plan["size"]) == [
        len(brute_force.words(text)) for text in docs.text
    ]
    source_stats = mix_plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_token_export_matches_tokenizer_ids(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in docs.text
    ]
    export = collect_by_doc_id(queries.token_export(spark, folder))
    assert list(export.ids_crc32) == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids
    ]
    assert list(export.start + export.n_tokens) == list(
        np.cumsum(list(map(len, expected_ids)))
    )


@pytest.mark.parametrize("job", [queries.page_archive, queries.url_verdicts])
def test_page_jobs_match_reference_sql(spark, tmp_path, pages, job):
    rows = [tuple(page) for page in pages.itertuples(index=False)]
    rows += [
        (-1, None, rows[3][2]),
        (10**6, "HTTP://EXAMPLE.ORG/es/?x", None),
        (-2, "org/", ""),
    ]
    append_tables(
        tmp_path,
        pages=make_arrow_table(rows, "page_id BIGINT, url STRING, html STRING"),
    )
    assert_matches_sql(job, job(spark, tmp_path), tmp_path)


def test_equal_texts_have_equal_fingerprints(spark, folder, docs):
    result = collect_by_doc_id(queries.document_fingerprints(spark, folder))
    assert result.groupby(docs.text).fingerprint.nunique().max() == 1
    assert result.fingerprint.nunique() > 0.95 * docs.text.nunique()


def test_predicts_language_of_held_out_documents(spark, folder, docs):
    predictions = collect_by_doc_id(queries.document_languages(spark, folder))
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs.index
    ]
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() >= 0.97


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, docs
):
    scored = collect_by_doc_id(queries.document_likelihoods(spark, folder))
    expected = brute_force.unigram_scores(
        list(docs.text[~scored.held_out]), list(docs.text)
    )
    assert np.allclose(
        scored[["n_tokens", "n_known", "train_tokens", "base_score"]], expected
    )
    assert (scored.score > scored.base_score)[scored.held_out].mean() >= 0.95


def test_duplicate_groups_match_all_pairs_comparison(spark, folder, docs):
    expected = brute_force.expected_duplicate_groups(docs.text.to_dict(), "0.85")
    assert to_multiset(queries.duplicate_groups(spark, folder)) == dict.fromkeys(
        expected, 1
    )


def test_personal_data_report_includes_all_regex_spans(spark, folder, docs):
    report = collect_by_doc_id(queries.personal_data_report(spark, folder))
    for text, row in zip(docs.text, report.itertuples(), strict=True):
        spans = [
            ":".join(map(str, span)) for span in brute_force.find_regex_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_flags_only_documents_containing_benchmark_items(spark, folder, docs):
    benchmark_items = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    expected = [
        any(item.casefold() in text.casefold() for item in benchmark_items)
        for text in docs.text
    ]
    assert any(expected)
    assert (
        list(collect_by_doc_id(queries.benchmark_leaks(spark, folder)).contaminated)
        == expected
    )


def test_url_verdicts_use_longest_matching_rule(spark, folder, pages):
    assert to_multiset(queries.url_verdicts(spark, folder)) == Counter(
        (page.page_id, *brute_force.url_verdict(page.url, queries.URL_RULES))
        for page in pages.itertuples()
    )
