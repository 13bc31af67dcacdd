"""Quality rules that score documents by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
trusted text and another from the whole corpus (Xie et al., 2023). A document's score is its mean log
likelihood ratio per n-gram. Fitting shuffles one row per bucket per task; scoring needs no shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import bind, evaluate_once, or_default
from landfall.llm.columns import SPACES, WORD, constant_array, find_all

# Punctuation runs are separate tokens and case is preserved: both help distinguish prose from noise.
TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}]+|[^{SPACES}\p{{L}}\p{{M}}\p{{N}}]+"
SYMBOL = "[#*$%&|<>]"


def _token_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return a token's unigram and bigram hash buckets. `next_token` is null at the end of the text."""
    return [
        F.pmod(hashed, F.lit(buckets))
        for hashed in (F.hash(token), F.hash(token, next_token, F.lit(2)))
    ]


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are compared by a 64-bit hash. Sorting finds the duplicates, and a single pass over the
    trigrams, alongside the list of those that occur only once, counts the words the duplicates cover.
    """

    def hash_trigram(last_word: Column, start: Column) -> Column:
        return F.xxhash64(words[start], words[start + 1], last_word)

    def sum_coverage(trigrams: Column, singletons: Column) -> Column:
        def accumulate(acc: Column, trigram: Column) -> Column:
            singleton_index = acc[0]
            uncovered = acc[1]
            total = acc[2]
            after_singleton = F.array(
                singleton_index + 1, F.least(uncovered + 1, F.lit(3)), total
            )
            after_duplicate = F.array(singleton_index, F.lit(1), total + uncovered)
            return F.when(
                trigram == F.get(singletons, singleton_index), after_singleton
            ).otherwise(after_duplicate)

        return F.aggregate(trigrams, F.lit([0, 3, 0]), accumulate)[2]

    def count_repeated_words(trigrams: Column) -> Column:
        def count_covered_by(duplicates: Column) -> Column:
            total = bind(
                F.array_except(trigrams, duplicates),
                lambda singletons: sum_coverage(trigrams, singletons),
            )
            return F.when(F.size(duplicates) > 0, total).otherwise(0)

        def find_duplicates(sorted_trigrams: Column) -> Column:
            return F.filter(
                sorted_trigrams,
                lambda trigram, i: trigram == F.get(sorted_trigrams, i - 1),
            )

        return bind(bind(F.sort_array(trigrams), find_duplicates), count_covered_by)

    return bind(
        F.transform(F.slice(words, 3, F.size(words)), hash_trigram),
        count_repeated_words,
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of model-independent text counts, all 0 for null text.

    `word_chars` counts the code points in words, `n_dup_lines` counts the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` is `repeated_word_count`.
    """
    lines = F.filter(F.split(or_default(text, ""), "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.size(find_all(text, SYMBOL)),
            "n_dup_lines": bind(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": repeated_word_count(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(find_all(text, WORD), compute_metrics)


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 15,
    pseudo_count: float = 1.0,
) -> tuple[float, ...]:
    """Estimate each bucket's log probability ratio between the `text` of `trusted` and of `corpus`.

    All rows of both DataFrames are counted. Corpus counts are scaled to the size of the trusted text
    before both are smoothed with `pseudo_count`, so buckets too rare to be informative are neutral.
    Without trusted text, all buckets are neutral.
    """
    texts = corpus.select("text", F.lit(False).alias("trusted")).union(
        trusted.select("text", F.lit(True))
    )
    bigrams = F.arrays_zip("tokens", F.slice("tokens", 2, F.size("tokens")))
    counts = (
        texts.select(
            "trusted", evaluate_once(find_all(F.col("text"), TOKEN)).alias("tokens")
        )
        .select("trusted", F.inline(bigrams).alias("token", "following"))
        .select(
            "trusted",
            F.explode(
                F.array(*_token_buckets(F.col("token"), F.col("following"), buckets))
            ),
        )
        .toDF("trusted", "bucket")
        .groupBy("bucket")
        .agg(
            F.count_if("trusted").alias("target"),
            F.count_if(~F.col("trusted")).alias("raw"),
        )
        .collect()
    )
    scale = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    ratios = [0.0] * buckets
    for bucket, target_count, raw_count in counts:
        ratios[bucket] = round(
            math.log(
                (target_count + pseudo_count) / (raw_count * scale + pseudo_count)
            ),
            4,
        )
    return tuple(ratios)


@dataclass(frozen=True)
class QualityRules:
    """Fitted `log_ratios` and the thresholds that a document must meet.

    Text similar to the trusted text scores near or above 0. The default `min_score` rejects a document
    whose typical n-gram is about 1.5 times as likely in the raw corpus.
    """

    log_ratios: tuple[float, ...]
    min_score: float = -0.4
    min_words: int = 50
    max_repeat_percent: int = 50

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        ratios = constant_array(self.log_ratios)

        def compute_mean(tokens: Column) -> Column:
            def score_token(token: Column, i: Column) -> Column:
                unigram, bigram = _token_buckets(
                    token, F.get(tokens, i + 1), len(self.log_ratios)
                )
                return ratios[unigram] + ratios[bigram]

            total = F.aggregate(
                F.transform(tokens, score_token), F.lit(0.0), lambda acc, x: acc + x
            )
            return total / F.greatest(2 * F.size(tokens), F.lit(1))

        return bind(find_all(text, TOKEN), compute_mean)

    def fails_base(self, metrics: Column) -> Column:
        """Check whether a text is too short or too repetitive, given its `text_metrics`."""
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's `doc_id`, `text_metrics` fields, `base_failed`, `kept` and `score`.

    A document is kept if it passes the base rules and scores at least `min_score`. Null or empty text
    has no words and fails. Texts are never truncated, and identical texts or duplicate rows get the
    same result. Null ids are preserved, other columns are not read, and empty input produces empty
    output.
    """
    text = F.col("text")
    base_failed = rules.fails_base(F.col("measures"))
    scored = docs.select(
        "doc_id", text_metrics(text).alias("measures"), rules.score(text).alias("score")
    )
    is_accepted = ~base_failed & (F.col("score") >= rules.min_score)
    return scored.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        is_accepted.alias("kept"),
        "score",
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    text = F.col("text")
    return docs.where(
        ~bind(text_metrics(text), rules.fails_base)
        & (rules.score(text) >= rules.min_score)
    )
