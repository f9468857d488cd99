"""Quality filtering with weak supervision, implemented in pure Spark SQL.

Each rule is a labelling function that votes good or bad on a document, or abstains. No labels are needed: rule
accuracies are estimated by expectation-maximisation from agreement between the rules across the corpus (Ratner et
al., "Data programming", 2016). Documents are then filtered on their posterior probability of being good, so a
single rule can be outvoted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, literals, named
from stridelake.llm.documents import ROW_KEY, TEXT, filter_by_row_keys, words_sql
from stridelake.llm.steps import store

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "for",
        "was",
        "with",
        "as",
        "on",
        "be",
    ),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "des",
        "auf",
        "für",
        "ist",
        "im",
        "ein",
    ),
    *(
        "de",
        "la",
        "le",
        "et",
        "les",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "qui",
        "dans",
    ),
    *(
        "el",
        "y",
        "los",
        "se",
        "del",
        "las",
        "por",
        "con",
        "no",
        "una",
        "su",
        "para",
        "es",
        "al",
    ),
)

# Base filter: reject documents that are too short or too repetitive, regardless of the rule votes.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The label model is fitted on the counts of at most 3 ** MAX_RULES vote patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by SQL predicates on the columns of `compute_text_metrics`.

    The rule abstains if neither predicate holds, and `bad` takes precedence over `good`.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> str:
        """The SQL expression for the vote: -1 (bad), 0 (abstain) or 1 (good)."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


# The absence of one defect says little about the others, so rules vote good only on evidence of natural prose.
RULES = (
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.5 * n_letters"),
    QualityRule("repeated_words", bad="n_repeat_words > 0.5 * n_words"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    QualityRule(
        "punctuation",
        bad="n_marks > 0.45 * n_words",
        good="n_marks > 0.02 * n_words AND n_marks < 0.3 * n_words",
    ),
    QualityRule(
        "stop_words",
        bad="n_words >= 50 AND n_stop_words < 0.03 * n_words",
        good="n_stop_words > 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the accuracy of each rule when it votes."""

    prior: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document is good, given its votes."""
        evidence = sum(
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + math.exp(-_log_odds(self.prior) - evidence))

    def posterior_sql(self, votes_col: str) -> str:
        """Return a SQL expression that computes `posterior` from an array column of votes."""
        evidence = (
            f"{votes_col}[{i}] * {literal(_log_odds(accuracy))}"
            for i, accuracy in enumerate(self.accuracies)
        )
        return f"1 / (1 + exp(-({' + '.join([literal(_log_odds(self.prior)), *evidence])})))"


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return text metrics, `base_failed`, `kept`, `probability` and `votes` for each row of `docs` (doc_id, text).

    A document is kept unless it fails the base filter or its probability of being good is below
    `min_probability`. Null and empty texts have no words, so they fail the base filter. If every rule abstains,
    the probability is the corpus prior. Duplicate rows are each counted, and empty input returns no rows.
    """
    return (
        _apply_rules(docs, rules, min_probability).select("key.doc_id", "*").drop("key")
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`, unchanged."""
    return filter_by_row_keys(
        docs, _apply_rules(docs, rules, min_probability).filter("kept")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's `key` with code point, word and non-blank line counts over its full text.

    `n_marks` counts characters other than letters, digits and whitespace, and `n_symbols` counts `#*$%&|<>`.
    `n_dup_lines` counts lines that duplicate an earlier line. `n_repeat_words` counts the words covered by any
    word trigram that occurs more than once in the text.
    """
    tokenized = docs.select(
        *named(
            key=ROW_KEY,
            words=words_sql(TEXT),
            lines=rf"filter(split({TEXT}, '\n'), line -> line RLIKE r'[^ \t-\r]')",
            # Most text is lowercase letters and whitespace. Stripping them makes the other classes cheap to count.
            rest=rf"regexp_replace({TEXT}, r'[a-z \t-\r\p{{Ll}}\p{{Lo}}\p{{M}}]+', '')",
        )
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": _count_in_rest("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "aggregate(transform(repeats, (at, i) -> least(get(repeats, i + 1) - at, 3)), 0, "
        "(covered, more) -> covered + more)",
        "n_lines": "size(lines)",
        "n_letters": rf"word_chars - length(rest) + {_count_in_rest(r'\p{L}')}",
        "n_capitals": _count_in_rest(r"\p{Lu}"),
        "n_marks": rf"length(rest) - {_count_in_rest(r'\p{L}\p{N}')}",
        "n_stop_words": f"size(filter(words, word -> word IN ({literals(STOP_WORDS)})))",
    }
    return (
        _with_repeated_trigrams(tokenized)
        .select("*", *named(word_chars="length(concat_ws('', words))"))
        .select(
            "key",
            *named(**{name: f"bigint({expr})" for name, expr in metric_exprs.items()}),
        )
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit a label model by expectation-maximisation, given the document count for each vote pattern.

    Every estimate is initialised to 0.8 and smoothed towards that value with a pseudocount of 10. Accuracies are
    clamped to at least 0.5 to prevent label switching between good and bad.
    """
    initial, pseudocount = 0.8, 10
    model = LabelModel(initial, (initial,) * n_rules)
    n_docs = sum(pattern_counts.values())
    n_votes = [
        sum(count for votes, count in pattern_counts.items() if votes[rule])
        for rule in range(n_rules)
    ]
    for _ in range(max_iterations):
        n_good, n_correct = 0.0, [0.0] * n_rules
        for votes, count in pattern_counts.items():
            expected_good = count * model.posterior(votes)
            n_good += expected_good
            for rule, vote in enumerate(votes):
                if vote:
                    n_correct[rule] += (
                        expected_good if vote > 0 else count - expected_good
                    )
        accuracies = (
            max((correct + initial * pseudocount) / (n + pseudocount), 0.5)
            for correct, n in zip(n_correct, n_votes)
        )
        previous = model
        model = LabelModel(
            (n_good + initial * pseudocount) / (n_docs + pseudocount), tuple(accuracies)
        )
        if (
            math.dist(
                (previous.prior, *previous.accuracies), (model.prior, *model.accuracies)
            )
            < 1e-9
        ):
            break
    return model


def _apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote, got {len(rules)}")
    metrics = store(compute_text_metrics(docs))
    with_votes = metrics.select(
        "*", *named(votes=f"array({', '.join(rule.vote for rule in rules)})")
    )
    pattern_counts = sorted(
        (tuple(votes), count)
        for votes, count in with_votes.groupBy("votes").count().collect()
    )
    model = fit_label_model(dict(pattern_counts), len(rules))
    scored = with_votes.select(
        "*", *named(base_failed=BASE_FAILED, probability=model.posterior_sql("votes"))
    )
    keep_condition = f"NOT base_failed AND probability >= {literal(min_probability)}"
    return scored.select(
        *metrics.columns,
        "base_failed",
        *named(kept=keep_condition),
        "probability",
        "votes",
    )


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add `repeats`, the ascending start positions of the trigrams that occur more than once in `words`.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as integers, with the hash in the high bits
    and the position in the low bits. Only the few that share a hash are re-sorted by their text, which rules out
    hash collisions.
    """
    trigram = "words[at], words[at + 1], words[at + 2]"
    hashed = f"transform(sequence(0, size(words) - 3), at -> shiftleft(bigint(hash({trigram})), 32) + at)"
    same_hash = "shiftright(entry, 32) IN (shiftright(get(hashed, i - 1), 32), shiftright(get(hashed, i + 1), 32))"
    candidate_positions = f"transform(filter(hashed, (entry, i) -> {same_hash}), entry -> int(entry & 2147483647))"
    candidates = f"transform({candidate_positions}, at -> named_struct('gram', concat_ws(' ', {trigram}), 'at', at))"
    same_words = "entry.gram IN (get(spelled, i - 1).gram, get(spelled, i + 1).gram)"
    return (
        df.select(
            "*", *named(hashed=f"IF(size(words) < 3, array(), sort_array({hashed}))")
        )
        .select(*df.columns, *named(spelled=f"sort_array({candidates})"))
        .select(
            *df.columns,
            *named(
                repeats=f"sort_array(filter(spelled, (entry, i) -> {same_words}).at)"
            ),
        )
    )


def _count_in_rest(char_class: str) -> str:
    return f"length(regexp_replace(rest, {literal(f'[^{char_class}]+')}, ''))"


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
