"""Column expressions for per-text statistics. Words are split on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from travel_mart.llm.frames import let

# Regex character classes, without the enclosing brackets.
SYMBOLS = "#*$%&|<>"
UPPERCASE_LETTERS = r"\p{Lu}"
LETTERS_AND_SPACE = r"\p{L}\s\p{M}"


def split_into_words(text: Column) -> Column:
    return array_remove(split(text, r"\s+"), "")


def split_into_lines(text: Column) -> Column:
    """Split the text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def extract_non_letters(text: Column) -> Column:
    """Reduce the text to a much shorter string of its digits, punctuation and symbols."""
    return regexp_replace(text, f"[{LETTERS_AND_SPACE}]+", "")


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent, so a text of m words takes O(m log m) time.
    """

    def build_ngram(word: Column, i: Column) -> Column:
        return concat_ws(" ", word, *[get(words, i + offset) for offset in range(1, n)])

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                get(ordered, i - 1)["run"], get(ordered, i + 1)["run"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda s, i: least(lit(n), s - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def compute_duplicate_coverage(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
        )
        starts = let(sort_array(indexed), find_duplicate_starts)
        return when(
            count_duplicates(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
    return let(transform(first_words, build_ngram), compute_duplicate_coverage)
