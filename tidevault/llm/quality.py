"""Filter out non-prose documents using threshold-based quality rules.

The rules compile to a single column expression, so evaluating a corpus is one projection over the
scan, with no shuffle or UDF. Words are split on ASCII whitespace. Lines are split on line feeds,
and blank lines are ignored.

Null text is treated as empty, so all its counts and ratios are 0. Each row is evaluated
independently on its full text, so duplicate rows get the same result. Only ``text`` and the
optional ``lang`` column affect the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidevault.llm.columns import bind_once, empty_if_null, split_on_whitespace

REPEAT_WINDOW = 3

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "auf das dem den der die ein eine für in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pour que qui sur un une",
    "es": "al con de del el en es la las los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a quality metric, optionally restricted to ``languages``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] | None = None

    def is_broken(self, metrics: Column, language: Column) -> Column:
        value = metrics[self.measure]
        is_violated = lit(False)
        if self.least is not None:
            is_violated |= value < self.least
        if self.most is not None:
            is_violated |= value > self.most
        if self.languages is not None:
            is_violated &= empty_if_null(language).isin(*self.languages)
        return is_violated


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "repeat_word_ratio", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("shouting", "capital_ratio", most=0.4),
    Rule("few_stop_words", "stop_word_ratio", least=0.06, languages=tuple(STOP_WORDS)),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("bullet_list", "bullet_line_ratio", most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``broken_rules`` names and ``kept`` flag."""
    results = docs.select("doc_id", inline(array(_evaluate_rules(docs, rules))))
    passed = size("broken_rules") == 0
    return results.select("doc_id", "measures.*", "broken_rules", passed.alias("kept"))


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, with all their columns."""
    return docs.filter(size(_evaluate_rules(docs, rules)["broken_rules"]).eqNullSafe(0))


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> Column:
    language = docs["lang"] if "lang" in docs.columns else lit("")

    def apply_rules(metrics: Column) -> Column:
        names = [when(rule.is_broken(metrics, language), rule.name) for rule in rules]
        violations = array_compact(array(*names).cast("array<string>"))
        return struct(metrics.alias("measures"), violations.alias("broken_rules"))

    return bind_once(
        bind_once(_text_counts(empty_if_null(docs["text"])), _compute_metrics),
        apply_rules,
    )


def _text_counts(text: Column) -> Column:
    stop_words = sorted(
        {word for words in STOP_WORDS.values() for word in words.split()}
    )
    stop_word_variants = [*stop_words, *map(str.capitalize, stop_words)]

    def build_counts(words: Column, lines: Column) -> Column:
        return _named_struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
            n_capitals=regexp_count(text, lit(r"\p{Lu}")),
            n_stop_words=size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            n_repeat_words=_count_repeated_words(words),
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
            n_bullet_lines=size(
                F.filter(lines, lambda line: _starts_with_bullet(line))
            ),
            n_ellipsis_lines=size(
                F.filter(lines, lambda line: _ends_in_ellipsis(line))
            ),
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return bind_once(
        split_on_whitespace(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _compute_metrics(counts: Column) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
    )
    return _named_struct(
        **{name: counts[name].cast("long") for name in count_fields},
        mean_word_chars=ratio("word_chars", "n_words"),
        symbol_ratio=ratio("n_symbols", "n_words"),
        capital_ratio=ratio("n_capitals", "word_chars"),
        stop_word_ratio=ratio("n_stop_words", "n_words"),
        repeat_word_ratio=ratio("n_repeat_words", "n_words"),
        dup_line_ratio=ratio("n_dup_lines", "n_lines"),
        bullet_line_ratio=ratio("n_bullet_lines", "n_lines"),
        ellipsis_line_ratio=ratio("n_ellipsis_lines", "n_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. They are compared by 64-bit hash, which is several
    times faster than comparing text. A collision occurs in about one in 10^11 documents of
    20,000 words.
    """

    def hash_ngram(first_word: Column, pos: Column) -> Column:
        next_words = [get(words, pos + offset) for offset in range(1, REPEAT_WINDOW)]
        return _named_struct(phrase=xxhash64(first_word, *next_words), at=pos)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(ngrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_hash) | (ngram["phrase"] == next_hash)

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        lengths = transform(
            starts, lambda pos, i: F.least(get(starts, i + 1) - pos, ngram_size)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return bind_once(
        bind_once(
            sort_array(transform(first_words, hash_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )


def _starts_with_bullet(line: Column) -> Column:
    return left(ltrim(line, lit(" \t")), lit(1)).isin("-", "*", "•", "‣", "◦")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
