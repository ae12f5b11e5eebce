"""Document quality scoring by weak supervision, using only built-in Spark functions.

Each heuristic rule votes good or bad on a document, or abstains. No rule has a veto. Expectation-
maximisation (EM) estimates the rules' accuracies from their agreement, without labels, and a
document's quality is the posterior probability that it is good given its votes.

The model depends only on vote patterns, so one aggregation reduces any corpus to at most
``3 ** len(rules)`` counts, and EM iterates over those.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    exp,
    flatten,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm import frames
from skyledger.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 11
REPEAT_WINDOW = 8
# Hard limits: a text that violates either is rejected regardless of its votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Smoothing priors: every rule starts with this accuracy, weighted as _PRIOR_VOTES pseudo-counts.
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_VOTES = 20
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEATED_WORD_PATTERN = r" (\S++)(?= \1(?!\S))"
# Most text consists of runs of lowercase words. The outline column collapses each run to one
# letter, which does not affect the counts below.
_LOWERCASE_RUN_PATTERN = r"\p{Ll}[\p{Ll} ]*\p{Ll}"
_NON_LETTER_PATTERN = r"[^a-z\s\p{L}\p{M}]"
_OUTLINE_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_bare_words": r"(?<!\S)[^\p{L}\s]++(?!\S)",
    "n_shouted_words": r"\p{Lu}{2,}+(?!\p{Ll})",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
    "n_sentences": r"[.!?。]++(?![\p{L}\p{N}&&[^\p{IsHan}]])",
}


@dataclass(frozen=True)
class Rule:
    """A labelling rule that compares ``measure / per`` with the ``good`` and ``bad`` thresholds.

    Both thresholds are inclusive. The rule abstains between them, or when ``per`` is 0.
    """

    name: str
    measure: str
    per: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        signed_ratio = try_divide(self.measure, self.per) * sign
        vote = when(signed_ratio >= self.good * sign, GOOD).when(
            signed_ratio <= self.bad * sign, BAD
        )
        return vote.otherwise(ABSTAIN)


RULES = (
    Rule("few_symbols", "n_symbols", "n_words", good=0.05, bad=0.15),
    Rule("mostly_letters", "n_letters", "word_chars", good=0.9, bad=0.75),
    Rule("real_words", "n_bare_words", "n_words", good=0.08, bad=0.2),
    Rule("no_shouting", "n_shouted_words", "n_words", good=0.1, bad=0.3),
    Rule("calm_punctuation", "n_mark_runs", "n_words", good=0.02, bad=0.15),
    Rule("whole_sentences", "n_sentences", "n_words", good=0.3, bad=0.55),
    Rule("readable_words", "word_chars", "n_words", good=10, bad=15),
    Rule("varied_words", "n_distinct_words", "root_of_words", good=3, bad=2),
    Rule("no_stutter", "n_echoed_words", "n_words", good=0.05, bad=0.2),
    Rule("fresh_lines", "n_dup_lines", "n_lines", good=0.2, bad=0.5),
    Rule("fresh_passages", "n_repeat_words", "n_words", good=0.15, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents.

    Votes are assumed conditionally independent given the true label. Abstentions carry no weight.
    """

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get weight 0."""
        return [
            {
                GOOD: max(0.0, math.log(good_accuracy / (1 - bad_accuracy))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good_accuracy) / bad_accuracy)),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_odds)
        for rule_idx, weights in enumerate(self.evidence()):
            vote_weights = array(*(lit(weights[vote]) for vote in (BAD, ABSTAIN, GOOD)))
            log_odds += vote_weights[votes[rule_idx] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(counts: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
    """Fit a label model by expectation-maximisation on document counts per vote pattern."""
    patterns = sorted(counts)

    def estimate_accuracies(label: int, class_counts: list[float]) -> tuple[float, ...]:
        correct_votes = [_PRIOR_VOTES * _PRIOR_ACCURACY[label]] * n_rules
        total_votes = [float(_PRIOR_VOTES)] * n_rules
        for votes, n_docs in zip(patterns, class_counts):
            for rule_idx, vote in enumerate(votes):
                correct_votes[rule_idx] += n_docs * (vote == label)
                total_votes[rule_idx] += n_docs * (vote != ABSTAIN)
        return tuple(
            correct / total for correct, total in zip(correct_votes, total_votes)
        )

    def m_step(good_counts: list[float], bad_counts: list[float]) -> LabelModel:
        total = sum(good_counts) + sum(bad_counts) + _PRIOR_VOTES
        good_share = (sum(good_counts) + _PRIOR_VOTES * _PRIOR_GOOD_SHARE) / total
        return LabelModel(
            good_share,
            estimate_accuracies(GOOD, good_counts),
            estimate_accuracies(BAD, bad_counts),
        )

    def e_step(model: LabelModel) -> list[float]:
        weights = model.evidence()
        log_odds = (
            model.prior_odds + sum(map(dict.get, weights, votes)) for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    model = m_step([], [])
    posteriors = e_step(model)
    for _ in range(_MAX_ITERATIONS):
        good_counts = [
            counts[votes] * posterior for votes, posterior in zip(patterns, posteriors)
        ]
        model = m_step(
            good_counts,
            [counts[votes] - n_good for votes, n_good in zip(patterns, good_counts)],
        )
        prev_posteriors, posteriors = posteriors, e_step(model)
        if all(
            abs(new - old) < _CONVERGENCE_TOLERANCE
            for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on the whole corpus, and return the scored rows and the model.

    Each row has ``doc_id``, the metrics used by the rules, its ``votes``, the posterior
    ``quality``, ``base_failed`` (too short or too repetitive) and ``kept``. Words are delimited by
    ASCII whitespace. A null or empty text has no words and fails. Duplicate rows and null ids are
    scored normally, but texts are deduplicated for fitting so that heavily duplicated ones cannot
    skew the model. Empty input returns no rows, and other columns are ignored.
    """
    return _fit_and_score(docs, frames.doc_id(), rules, threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns. No text is shuffled."""
    scored_df, _ = _fit_and_score(docs, frames.pack_row(), rules, threshold)
    return frames.unpack_row(scored_df.filter("kept"))


def _fit_and_score(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[Rule], threshold: float
) -> tuple[DataFrame, LabelModel]:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules; their vote patterns are fitted in memory."
        )
    votes = array(*(rule.vote() for rule in rules))
    metrics_df = _compute_text_metrics(
        docs.select(passthrough_col, frames.text_or_empty())
    )
    votes_df = materialize(metrics_df.withColumn("votes", votes))
    pattern_counts = (
        votes_df.select("votes", "text_hash")
        .distinct()
        .groupBy("votes")
        .count()
        .collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    scored_df = votes_df.drop("text_hash").withColumns(
        {
            "quality": model.posterior(col("votes")),
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    return (
        scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= threshold)
        ),
        model,
    )


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its hash and metric columns."""
    words, lines = col("words"), col("lines")
    tokenized_df = df.withColumns(
        {
            "words": _split_words(col("text")),
            "outline": regexp_replace("text", _LOWERCASE_RUN_PATTERN, "a"),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_letters": word_chars - regexp_count("outline", lit(_NON_LETTER_PATTERN)),
        "n_distinct_words": size(array_distinct(words)),
        # Vocabulary size grows roughly as the square root of text length (Heaps' law).
        "root_of_words": sqrt(size(words)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_echoed_words": regexp_count("text", lit(_REPEATED_WORD_PATTERN)),
    }
    for name, pattern in _OUTLINE_COUNT_PATTERNS.items():
        counts[name] = regexp_count("outline", lit(pattern))
    columns = {name: count.cast("long") for name, count in counts.items()}
    columns["text_hash"] = xxhash64("text")
    return tokenized_df.withColumns(columns).drop("text", "words", "outline", "lines")


def _split_words(text: Column) -> Column:
    """Return the matches of ``_WORD_PATTERN``, splitting on a literal space to avoid a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are compared by 64-bit hash, and are sorted only if the text contains a duplicate.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes, lambda key, pos: struct(key.alias("key"), pos.alias("at"))
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        starts = _let(sort_array(indexed_hashes), _find_repeated_ngram_starts)
        return when(has_repeats, _let(starts, _count_covered_words)).otherwise(0)

    return when(
        n_ngrams > 1, _let(_hash_ngrams(words, REPEAT_WINDOW), count_from_hashes)
    ).otherwise(0)


def _hash_ngrams(words: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` words by recursively combining the keys of its two halves."""
    if width == 1:
        return words
    half_keys = _hash_ngrams(words, width - width // 2)
    return _let(
        half_keys,
        lambda keys: _neighbours(keys, lambda a, b: xxhash64(a, b), width // 2),
    )


def _neighbours(
    items: Column, combine: Callable[[Column, Column], Column], offset: int = 1
) -> Column:
    n_pairs = size(items) - offset
    return zip_with(
        F.slice(items, 1, n_pairs), F.slice(items, 1 + offset, n_pairs), combine
    )


def _find_repeated_ngram_starts(sorted_windows: Column) -> Column:
    duplicate_pairs = _neighbours(
        sorted_windows, lambda a, b: when(a.key == b.key, array(a.at, b.at))
    )
    return sort_array(flatten(array_compact(duplicate_pairs)))


def _count_covered_words(starts: Column) -> Column:
    increments = _neighbours(starts, lambda a, b: least(b - a, lit(REPEAT_WINDOW)))
    return aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)
