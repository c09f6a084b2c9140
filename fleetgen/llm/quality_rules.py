"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgen.llm.tables import let, text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du elle en est et il la le les par pas pour que qui sur un une
    con del el es las los no para por se su una y
    """.split())


class Rule(NamedTuple):
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``.

    Texts with fewer than ``from_words`` words are too short for a reliable ratio and always pass.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def fails(self, measures: Column) -> Column:
        """Return whether the rule fails. Uses integers so a ratio exactly on a bound passes."""

        def diff_from_bound(bound: float) -> Column:
            fraction = Fraction(bound).limit_denominator(1_000_000)
            divisor = measures[self.per] if self.per else 1
            return (
                measures[self.measure] * fraction.denominator
                - divisor * fraction.numerator
            )

        too_low = (
            lit(False) if self.at_least is None else diff_from_bound(self.at_least) < 0
        )
        too_high = (
            lit(False) if self.at_most is None else diff_from_bound(self.at_most) > 0
        )
        return (measures.n_words >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("length", "n_words", at_least=10),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.2),
)

# Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=3,
        at_most=10,
        from_words=25,
    ),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.04, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=25),
    Rule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, from_words=25
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics from ``measures_of``, the ``failed_rules`` names, and a ``kept`` flag.

    Null or empty text has zero for all metrics, so it fails the length rule. Long texts are
    processed in full in O(n log n) time. All rows are preserved, including duplicates and null ids,
    and empty input gives empty output. Other columns pass through unless overwritten by a new one.
    """

    def evaluate_rules(measures: Column) -> Column:
        failed = failed_rules(measures, rules)
        return measures.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(measures_of(text_or_empty(), stop_words), evaluate_rules)
    )


def failed_rules(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the names of the rules that the ``measures`` struct fails, in ``rules`` order."""
    names = [when(rule.fails(measures), rule.name) for rule in rules]
    return array_compact(array(*names).cast("array<string>"))


def measures_of(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the text metrics that rules can reference. Blank lines are ignored."""

    def count_if(values: Column, predicate) -> Column:
        return size(F.filter(values, predicate))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_if(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•")
            ),
            "n_ellipsis_lines": count_if(lines, _ends_with_ellipsis),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice.

    N-grams are first sorted as packed integers, with a hash in the upper 32 bits and the start
    index in the lower 32. Only those that share a hash are expanded to strings and sorted again.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def pack_key(start: Column) -> Column:
        sampled_words = (words[start + offset] for offset in range(0, REPEAT_WINDOW, 2))
        return shiftleft(xxhash64(*sampled_words), 32) + start

    def expand_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    keys = transform(sequence(lit(0), n_ngrams - 1), pack_key)
    candidates = transform(
        _filter_to_duplicate_keys(keys, lambda key: shiftright(key, 32)), expand_ngram
    )
    duplicates = _filter_to_duplicate_keys(candidates, lambda ngram: ngram.words)
    return when(
        n_ngrams > 1, let(sort_array(duplicates.start), count_covered_words)
    ).otherwise(0)


def _filter_to_duplicate_keys(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the values whose key is not unique. Sorting the values must also order them by key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(value) == prev_key) | (key_fn(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_sorted)
