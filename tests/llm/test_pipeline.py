from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from travel_mart.llm.frames import stored


def test_each_stage_affects_only_its_target_documents(spark, data_dir: Path):
    input_dir = data_dir / "sf0.1"
    benchmark_text = pq.read_table(input_dir / "benchmark.parquet")["text"][0].as_py()
    clean_texts = {n: prose(n, 300) for n in range(60)} | {
        None: prose(99, 300),
        60: prose(60, 20_000),
    }
    # Synthetic cases: low quality, exact and near duplicates, benchmark contamination and PII.
    dirty_texts = {
        100: prose(100, 300).upper().replace(" ", "!! "),
        101: clean_texts[1],
        102: replace_random_words(clean_texts[2], 0, 3),
        103: f"{prose(103, 200)}\n{benchmark_text}",
        104: f"{prose(104, 200)} jo@example.org",
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), (3, clean_texts[3])]
    rows += [(200 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected, input_dtypes = clean_texts | dirty_texts, docs.dtypes

    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        cleaning_stages, [{100}, {101, 102}, {103}, set()], strict=True
    ):
        docs = stored(stage(spark, docs, str(input_dir)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "pii":
            expected[104] = f"{prose(104, 200)} [EMAIL]"
        actual = docs.filter("doc_id IS NULL OR doc_id < 200").collect()
        assert {
            row.doc_id: row.text for row in actual
        } == expected and docs.dtypes == input_dtypes
    assert len(actual) == len(expected) and all(
        row.n_chars == len(row.text) for row in actual
    )

    sampled = mix_stage(spark, docs, str(input_dir)).filter("doc_id < 200").collect()
    assert 0 < len(sampled) < len(expected)
    assert all(row.text == expected[row.doc_id] for row in sampled)


def test_empty_tables_pass_through_all_stages(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
