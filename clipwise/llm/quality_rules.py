"""Quality filters in pure Spark SQL: fixed repetition rules and a likelihood ratio over hashed n-grams.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted text and one on the raw
corpus (as in Xie et al., 2023). Fitting shuffles only per-bucket counts. The filter is a column expression over each
row's text, so applying it needs no shuffle or join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clipwise.functions.arrays import bind, array_literal

# Words are delimited by spaces and by these other ASCII whitespace characters.
CONTROL_WHITESPACE = r"\x09-\x0D"
# Runs of these characters become separate tokens, so a symbol is counted the same regardless of the adjacent word.
SEPARATOR_PATTERN = rf"[\p{{Punct}}{CONTROL_WHITESPACE}]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Weights are fixed-point integers in this unit, so their sum doesn't depend on summation order.
_WEIGHT_UNIT = 1e-3
_START_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class QualityRules:
    """Per-bucket log-likelihood ratios, and the minimum mean log ratio required to keep a document."""

    weights: tuple[int, ...]
    min_score: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        n_buckets: int = 1 << 16,
        smoothing: float = 10.0,
        min_score: float = -0.25,
    ) -> QualityRules:
        """Fit weights from the n-grams in ``text``. Only ``n_buckets`` counts per input are collected to the driver.

        Args:
            smoothing: Pseudocount added to each trusted count, and proportionally to each raw count, so rare buckets
                have little effect. If either input has no words, all scores are 0.
            min_score: Threshold in nats per n-gram. It is negative because clean text scores about 0 when the corpus
                is also clean.
        """
        trusted_counts, raw_counts = (
            _count_buckets(docs, n_buckets) for docs in (trusted, raw)
        )
        if not any(trusted_counts) or not any(raw_counts):
            return cls((0,), min_score)
        scale = sum(trusted_counts) / sum(raw_counts)
        counts = zip(trusted_counts, raw_counts, strict=True)
        ratios = (
            (n_trusted + smoothing) / (n_raw * scale + smoothing)
            for n_trusted, n_raw in counts
        )
        return cls(
            tuple(round(math.log(ratio) / _WEIGHT_UNIT) for ratio in ratios), min_score
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text metrics, ``base_failed`` and ``kept`` flags, and ``score``.

        A text fails the fixed rules if it has fewer than 10 words, or if over 20% of its words are in repeated
        five-word windows. Otherwise it is kept if it scores at least ``min_score``. Null text is treated as empty, so
        it has zero counts and fails. Duplicate rows and rows with a null id are evaluated normally, other columns are
        ignored, and empty input returns no rows. Text is never truncated.
        """
        df = docs.select("doc_id", _text_or_empty().alias("text")).withColumn(
            "words", _split_words(col("text"))
        )
        metrics = df.select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            length(array_join("words", "")).cast("long").alias("word_chars"),
            regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(col("text")).cast("long").alias("n_dup_lines"),
            _count_repeated_words(col("words")).alias("n_repeat_words"),
            self.score(col("text")).alias("score"),
        )
        failed = _fails_rules(col("n_words"), col("n_repeat_words"))
        passed = ~failed & (col("score") >= self.min_score)
        return metrics.select(
            *metrics.columns[:-1],
            failed.alias("base_failed"),
            passed.alias("kept"),
            "score",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as ``kept``, preserving all columns."""
        failed = bind(
            _split_words(_text_or_empty()),
            lambda words: _fails_rules(
                size(words).cast("long"), _count_repeated_words(words)
            ),
        )
        return docs.filter(~failed & (self.score(_text_or_empty()) >= self.min_score))

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of the n-grams in ``text``, or 0 if there are none."""
        weights = array_literal(self.weights, "long")

        def mean_log_ratio(tokens: Column) -> Column:
            def lookup_weight(token: Column, idx: Column) -> Column:
                unigram_bucket, bigram_bucket = _ngram_buckets(
                    token, get(tokens, idx + 1), len(self.weights)
                )
                return get(weights, unigram_bucket) + get(weights, bigram_bucket)

            return (
                _array_sum(transform(tokens, lookup_weight))
                * _WEIGHT_UNIT
                / greatest(2.0 * size(tokens), lit(1.0))
            )

        return bind(_tokenize(coalesce(text, lit(""))), mean_log_ratio)


def _count_buckets(docs: DataFrame, n_buckets: int) -> list[int]:
    tokenized = docs.select(_tokenize(_text_or_empty()).alias("tokens"))
    # With a non-outer explode, Spark would infer a filter on the array and tokenise the text two more times.
    tokens = tokenized.select(
        "tokens", posexplode_outer("tokens").alias("place", "token")
    ).filter("token IS NOT NULL")
    buckets = _ngram_buckets(col("token"), get("tokens", col("place") + 1), n_buckets)
    counts = dict(
        tokens.select(explode(array(*buckets)).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _ngram_buckets(
    token: Column, next_token: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram hash buckets. The last token is paired with an end-of-text sentinel."""
    bigram_hash = F.hash(token, coalesce(next_token, lit("\n")))
    return pmod(F.hash(token), lit(n_buckets)), pmod(bigram_hash, lit(n_buckets))


def _fails_rules(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^ {CONTROL_WHITESPACE}]")
    )
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Candidates are found by hash, then confirmed by exact comparison."""
    n_windows = size(words) - (WINDOW_WORDS - 1)

    def hash_windows(word_hashes: Column) -> Column:
        def combine_hashes(first_hash: Column, start: Column) -> Column:
            next_hashes = (
                get(word_hashes, start + step) for step in range(1, WINDOW_WORDS)
            )
            return reduce(
                lambda acc, x: shiftleft(acc, 1).bitwiseXOR(x), next_hashes, first_hash
            )

        return transform(F.slice(word_hashes, 1, n_windows), combine_hashes)

    def lookup_window(key: Column) -> Column:
        start = key.bitwiseAND(_START_MASK).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, idx: least(
                    get(starts, idx + 1) - start, lit(WINDOW_WORDS)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda value, start: value.bitwiseAND(~_START_MASK) + start
        )
        candidates = transform(
            _filter_duplicate_prefixes(keys, lambda key: key.bitwiseAND(~_START_MASK)),
            lookup_window,
        )
        starts = sort_array(
            _filter_duplicate_prefixes(
                candidates, lambda candidate: candidate["words"]
            )["start"]
        )
        return when(size(array_distinct(hashes)) == n_windows, 0).otherwise(
            bind(starts, count_covered_words)
        )

    hashes = bind(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(n_windows < 2, 0).otherwise(bind(hashes, count_from_hashes))


def _filter_duplicate_prefixes(
    values: Column, prefix_fn: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix, as extracted by ``prefix_fn``, occurs more than once."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, idx: Column) -> Column:
            prev_prefix, next_prefix = (
                prefix_fn(get(sorted_values, idx + step)) for step in (-1, 1)
            )
            return (prefix_fn(value) == prev_prefix) | (prefix_fn(value) == next_prefix)

        return F.filter(sorted_values, has_duplicate)

    return bind(sort_array(values), filter_sorted)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _split_words(text: Column) -> Column:
    return _split_on_spaces(regexp_replace(text, f"[{CONTROL_WHITESPACE}]", " "))


def _tokenize(text: Column) -> Column:
    return _split_on_spaces(regexp_replace(text, SEPARATOR_PATTERN, " $0 "))


def _split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty strings. A literal delimiter is about twice as fast as a regex match per token."""
    return array_remove(split(text, " "), "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
