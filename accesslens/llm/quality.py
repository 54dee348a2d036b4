"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from accesslens.llm.columns import WORD_PATTERN, let, text_or_empty, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par avec sur pas au il
    el y los las se del por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A measure must lie within `low` and `high`, in texts of at least `from_words` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def is_broken(self, measures: Column) -> Column:
        """Whether the struct of measures breaks this rule."""
        value = measures[self.measure]
        too_low = lit(False) if self.low is None else value < self.low
        too_high = lit(False) if self.high is None else value > self.high
        return (measures["n_words"] >= self.from_words) & (too_low | too_high)


# Texts that break these are too short or too repetitive for any use.
BASE_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("repeat_word_ratio", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=2, high=15),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.04, from_words=50),
    QualityRule("stutter_ratio", high=0.3),
    QualityRule("dup_line_char_ratio", high=0.2),
    QualityRule("words_per_line", low=2, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Adds the measures of `text`, the measures that are `broken`, and whether the row is `kept`.

    Each row is judged on its own, so nothing is shuffled, repeated rows get equal verdicts and an
    empty table stays empty. A null text is empty: all its measures are 0. A text of n words takes
    n log n steps. Other columns pass through, unless a result takes their name.
    """
    return with_struct_fields(docs, assess(text_or_empty(), rules, stop_words))


def assess(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """The results of `apply_rules` for a non-null text, as one struct."""

    def with_verdict(measures: Column) -> Column:
        names = [when(rule.is_broken(measures), rule.measure) for rule in rules]
        broken = array_compact(array(*names).cast("array<string>"))
        return measures.withField("broken", broken).withField("kept", size(broken) == 0)

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    counts = let(words, lambda bound: _compute_text_counts(text, bound, stop_words))
    return let(let(counts, _with_ratios), with_verdict)


def _compute_text_counts(
    text: Column, words: Column, stop_words: Collection[str]
) -> Column:
    def chars(texts: Column) -> Column:
        return length(array_join(texts, ""))

    def with_lines(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": chars(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_stutters": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "line_chars": chars(lines),
            "dup_line_chars": chars(lines) - chars(array_distinct(lines)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), with_lines
    )


def _with_ratios(counts: Column) -> Column:
    measures = counts
    for name, (part, whole) in {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "stutter_ratio": ("n_stutters", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
        "words_per_line": ("n_words", "n_lines"),
    }.items():
        measures = measures.withField(
            name, counts[part] / greatest(counts[whole], lit(1))
        )
    return measures


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which occurs more than once."""

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def placed_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    count = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), count - 1)
    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    windows = transform(starts, placed_window)
    # Most texts repeat nothing, which distinct hashes prove without sorting the windows.
    return (
        when(count < 2, 0)
        .when(size(array_distinct(hashes)) == count, 0)
        .otherwise(
            let(
                let(sort_array(windows), _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_repeated_window_starts(sorted_windows: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before, after = (get(sorted_windows, index + step)["text"] for step in (-1, 1))
        return (window["text"] == before) | (window["text"] == after)

    return sort_array(F.filter(sorted_windows, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to where the next one starts."""
    own = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(own, lit(0), lambda total, words: total + words)
