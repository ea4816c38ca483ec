"""Check every query on the sample tables for its schema, one row per input row and valid values."""

import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from html import unescape
from zlib import crc32

import pandas as pd
import pytest

from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from travel_mart.llm import queries
from travel_mart.llm.__main__ import JOBS, main

EXPECTED_SCHEMAS = {
    queries.near_duplicate_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.document_licenses: "doc_id:bigint,digest:string,license:string,licenses:string",
    queries.source_mixture: "doc_id:bigint,source:string,lang:string,topic:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.repeated_substrings: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


@pytest.fixture(scope="module")
def result(spark, sample):
    """Run all queries concurrently and yield a function returning a query's rows indexed by ID."""

    def run_query(query):
        df = query(spark, sample)
        assert df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        return df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(sample):
    return (
        pd.read_parquet(f"{sample}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


@pytest.mark.parametrize(
    "query", [query for query in EXPECTED_SCHEMAS if query is not queries.page_texts]
)
def test_returns_one_row_per_document(result, texts, query):
    assert result(query).index.tolist() == texts.index.tolist()


def test_contamination_flags_documents_containing_benchmark_items(
    result, texts, sample
):
    items = [
        " ".join(text.split())
        for text in pd.read_parquet(f"{sample}/benchmark.parquet").text
    ]
    expected = texts.map(
        lambda text: any(item in " ".join(text.split()) for item in items)
    )
    assert expected.any() and result(
        queries.benchmark_contamination
    ).contaminated.equals(expected)


def test_page_texts_extracts_article_content(result, sample):
    actual = result(queries.page_texts)
    for page in pd.read_parquet(f"{sample}/pages.parquet").itertuples():
        article = re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.loc[page.page_id].tolist() == [page.url, text, len(text)]


def test_pii_digest_and_counts_match_reference_spans(result, texts):
    actual = result(queries.personal_data)
    kinds = list(REFERENCE_PATTERNS)
    for doc_id, text in texts.items():
        spans = sorted(
            find_reference_spans(text), key=lambda span: (span[1], kinds.index(span[0]))
        )
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            actual.base_sha256[doc_id] == sha256(",".join(labels).encode()).hexdigest()
        )
        assert actual.loc[doc_id].tolist()[:4] == [
            [s[0] for s in spans].count(k) for k in kinds
        ]
        assert set(labels) <= set(actual.spans[doc_id].split(","))


def test_language_model_beats_unigram_baseline_on_held_out_documents(result, texts):
    scores = result(queries.language_model_scores)
    assert scores.held_out.tolist() == [
        crc32(str(i).encode()) % 7 == 2 for i in texts.index
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_classifier_is_accurate_on_held_out_labels(result, texts, sample):
    scores = result(queries.quality_scores)
    assert scores.held_out.tolist() == [
        crc32(str(i).encode()) % 3 == 1 for i in texts.index
    ]
    labels = (
        pd.read_parquet(f"{sample}/labels.parquet")
        .join(scores, "doc_id")
        .query("held_out")
    )
    assert (labels.predicted == labels.quality).mean() > 0.9


def test_near_duplicates_and_repeated_substrings_match_brute_force(result, texts):
    rows = list(texts.items())
    components = result(queries.near_duplicate_classes).itertuples(name=None)
    assert list(components) == test_jaccard_join.brute_force_components(rows, 4, 85)
    assert list(result(queries.repeated_substrings).itertuples(name=None)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in test_substring_dedup.brute_force_deduplicate(
            rows, 50
        )
    ]


def test_cli_exposes_all_queries_and_writes_output(spark, texts, sample, tmp_path):
    main(["personal-data", sample, str(tmp_path / "result")])
    assert set(JOBS.values()) == set(EXPECTED_SCHEMAS)
    assert len(pd.read_parquet(tmp_path / "result")) == len(texts)
