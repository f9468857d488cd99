"""Small test corpora. All texts, pages and addresses in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.sheets import frame

_SYLLABLES = "ka lo mi ren tu sha vel dor in ü é".split()
_FUNCTION_WORDS = "the of and to a in".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "count",
        "words",
        "data",
        "document",
        "unit",
        "copies",
        "length",
        "digest",
    ),
    *("kept", "host", "tokens", "rule", "score", "label", "n_chars", "_rank", "_copy"),
)


def prose(seed: object, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    )


def edited(text: str, seed: object, n_edits: int = 1) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


# (doc_id, text) rows covering nulls, blank text, Unicode, extreme IDs, duplicates, and long or repetitive text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, "no break here \x00 😀 İstanbul ǅ J̌ <|endoftext|> it's 12,5%"),
    (-(2**63), prose("lowest")),
    (2**63 - 1, prose("lowest").replace(" ", "\n\t", 9)),
    (7, prose("repeated row")),
    (7, prose("repeated row")),
    (8, prose("one id")),
    (8, prose("two texts")),
    (None, prose("no id")),
    (None, prose("one id")),
    (None, None),
    (9, prose("very long", 60_000)),
    (10, "a" * 5000),
    (11, "echo " * 3000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows and add `CLASHING_COLUMNS`."""
    df = frame(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    return with_clashing_columns(df.repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in CLASHING_COLUMNS))


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
