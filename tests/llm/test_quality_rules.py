from collections import Counter

from tests.llm.corpus import (
    sorted_tuples,
    make_documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from travel_mart.llm.quality_rules import apply_quality_rules


def compute_expected_counts(doc_id, text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    word_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    boundary_text = "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))
    texts = [boundary_text, boundary_text[:-4], "x " * 6, "l\n \n \nl\nl\r\n<#>"]
    rows = with_edge_case_rows(
        [*texts, prose(1, 9), prose(1, 10), f"{prose(2, 15_000)}\n{prose(2, 50)}"]
    )
    actual = apply_quality_rules(with_conflicting_columns(make_documents(spark, rows)))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    actual = actual.select(*columns.split()).collect()
    assert sorted_tuples(row[:-1] for row in actual) == sorted_tuples(
        compute_expected_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed, 200).replace(" ", " #")

    rows = [(n, prose(n, 200), "en", None) for n in range(240)]
    rows += [(300 + n, make_symbol_heavy_text(n), "en", "code") for n in range(50)]
    rows += [
        (400, make_symbol_heavy_text(400), "en", None),
        (401, prose(401, 200).upper(), "en", None),
    ]
    rows += [
        (402, make_symbol_heavy_text(402), "en", "tiny"),
        (403, prose(403, 200), None, None),
    ]
    result_df = apply_quality_rules(make_documents(spark, rows))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    rejected = result_df.filter("NOT kept").collect()
    first_violations = {row.doc_id: row.broken_rules.split(",")[0] for row in rejected}
    assert first_violations == {400: "symbols", 401: "capitals", 402: "symbols"}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
