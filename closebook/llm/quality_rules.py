"""Quality rules with adaptive thresholds per language and source.

Metrics are computed once per document. Quantile sketches estimate each signal's quartiles per
language and source, and a document fails if any signal is an outlier for its group (Tukey's
fences). Unlike a percentile cutoff, this rejects nothing in a group with no low-quality documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import sketches
from closebook.llm.expressions import bind, row_struct, text_or_empty
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize

GROUP = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_OTHER_WHITE_SPACE = "\t\n\v\f\r"


class Signal(NamedTuple):
    """A ratio of two counts that indicates low quality when high, or also low if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range. Without it, a signal that is zero for
    most documents would reject every document with a non-zero value.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.08),
    Signal("non_letters", "n_non_letters", "word_chars", 0.12),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    Signal("echoes", "n_echoes", "n_words", 0.08),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for deriving outlier thresholds from quartiles.

    Thresholds lie ``reach`` interquartile ranges beyond the quartiles. Group quartiles are shrunk
    towards the language's, and those towards the corpus's, with a prior weight of
    ``prior_documents``, so a few low-quality documents cannot skew a small group's thresholds.
    """

    reach: float = 3.0
    prior_documents: float = 50.0


def evaluate_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, :func:`text_counts` and :func:`apply_thresholds` flags.

    Reads ``text``, ``lang`` and ``source``. A null language or source forms its own group, and
    text with no words fails the base rule.
    """
    return _with_quality_flags(docs, F.col("doc_id"), config)


def drop_low_quality(
    docs: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`."""
    return _with_quality_flags(docs, row_struct(), config).where("kept").select("row.*")


def compute_quality_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return ``passthrough``, group keys, counts and ``base_failed`` (too short or repetitive)."""
    text = text_or_empty()
    metrics = docs.select(
        passthrough,
        *(F.col(name).cast("string") for name in GROUP),
        F.xxhash64(text).alias("text_hash"),
        F.inline(F.array(text_counts(text))),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per group and signal from the documents that pass the base rule.

    Texts are deduplicated within each group so that duplicates cannot dominate its distribution.
    The result is small enough to persist and can be unioned with sketches from later batches.
    """
    values = F.create_map(
        *(part for s in SIGNALS for part in (F.lit(s.name), F.col(s.name)))
    )
    signal_values = (
        metrics.where(~F.col("base_failed"))
        .select(
            *GROUP,
            "text_hash",
            *(signal.value.alias(signal.name) for signal in SIGNALS),
        )
        .distinct()
        .select(*GROUP, F.explode(values).alias("signal", "value"))
    )
    return sketches.build_sketches(signal_values, [*GROUP, "signal"], F.col("value"))


def compute_thresholds(
    sketch_df: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return one row per group, with a ``low``/``high`` threshold struct named for each signal."""
    quartiles = _estimate_quartiles(sketch_df, ["signal"])
    for keys in (["signal", "lang"], ["signal", *GROUP]):
        quartiles = _shrink_quartiles(
            _estimate_quartiles(sketch_df, keys), quartiles, keys, config
        )

    def build_bounds(signal: Signal) -> Column:
        lower, upper = F.col("lower"), F.col("upper")
        margin = config.reach * F.greatest(upper - lower, F.lit(signal.least_spread))
        low = lower - margin if signal.two_sided else F.lit(0.0)
        is_signal = F.col("signal") == signal.name
        bounds = {"low": low, "high": upper + margin}
        return F.struct(
            *(
                F.max(F.when(is_signal, bound)).alias(name)
                for name, bound in bounds.items()
            )
        )

    return quartiles.groupBy(*GROUP).agg(
        *(build_bounds(signal).alias(signal.name) for signal in SIGNALS)
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``outliers`` (the signals outside their thresholds) and the ``kept`` flag.

    A document is kept if it passes the base rule and has no outliers. Thresholds are inclusive,
    and a group without thresholds has no outliers.
    """

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col(signal.name)
        return F.when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    return (
        lookup_join(metrics, thresholds, GROUP)
        .withColumn("outliers", F.array_compact(F.array(*map(flag_outlier, SIGNALS))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("text_hash", *(signal.name for signal in SIGNALS))
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, character and line counts. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once, and
    ``n_echoes`` counts the words identical to the preceding word.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": F.size(consecutive_repeats),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Splitting on a literal character is several times faster than on a regex character class.
    normalised = reduce(_replace_with_space, _OTHER_WHITE_SPACE, text)
    all_words = F.array_remove(F.split(normalised, " "), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: build_counts(words, lines)),
    )


def _with_quality_flags(
    docs: DataFrame, passthrough: Column, config: ThresholdConfig
) -> DataFrame:
    metrics = materialize(compute_quality_metrics(docs, passthrough))
    thresholds = compute_thresholds(materialize(sketch_signals(metrics)), config)
    return apply_thresholds(metrics, materialize(thresholds))


def _estimate_quartiles(sketch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.estimate_quantiles(
        sketches.merge(sketch_df, keys), keys, lower=0.25, upper=0.75
    )


def _shrink_quartiles(
    quartiles: DataFrame,
    parent_quartiles: DataFrame,
    keys: Sequence[str],
    config: ThresholdConfig,
) -> DataFrame:
    """Shrink quartiles towards those of the parent group, which is keyed by ``keys[:-1]``."""
    priors = parent_quartiles.select(
        *keys[:-1], F.struct("lower", "upper").alias("prior")
    )
    weight = F.col("n") / (F.col("n") + config.prior_documents)
    weighted_quartiles = [
        (weight * F.col(name) + (1 - weight) * F.col("prior")[name]).alias(name)
        for name in ("lower", "upper")
    ]
    return lookup_join(quartiles, priors, keys[:-1]).select(*keys, *weighted_quartiles)


def _replace_with_space(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(" "))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have unique n-gram hashes and skip the sort."""
    all_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def hash_ngrams(hashes: Column) -> Column:
        return F.transform(
            all_starts, lambda pos: F.xxhash64(F.slice(hashes, pos, REPEAT_WINDOW))
        )

    def build_ngram(start: Column) -> Column:
        window = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(window.alias("window"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                *(F.get(ngrams, i + step)["window"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = bind(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    ngrams = F.sort_array(F.transform(all_starts, build_ngram))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(bind(hashes, _count_duplicates) == 0, 0)
        .otherwise(bind(bind(ngrams, find_repeat_starts), count_covered_words))
    )
