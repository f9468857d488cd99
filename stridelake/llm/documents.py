"""Word tokenization and row key helpers shared by the document operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.llm.batches import lengths_to_offsets
from stridelake.operators.dedupe import first_per_group

DOC_ID = "bigint(doc_id)"
TEXT = "coalesce(string(text), '')"

# Distinguishes rows even with duplicate or null ids, and sorts by id with nulls last. The explicit cast matches the
# type of a stored key. Without it, joins would add an implicit cast and force another shuffle downstream.
ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
ROW_KEY = f"CAST(struct(doc_id IS NULL, {DOC_ID}, xxhash64({TEXT})) AS {ROW_KEY_TYPE})"


def words_sql(text_expr: str) -> str:
    """Return a SQL expression that splits text on ASCII whitespace into an array of non-empty words."""
    return (
        rf"array_remove(split(regexp_replace({text_expr}, r'[\t-\r]', ' '), ' '), '')"
    )


class WordBatch(NamedTuple):
    """A batch of tokenized texts, stored as a ragged array of indices into the batch's `vocabulary`."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize non-null texts using the same rules as `words_sql`."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != pc.index(encoded.dictionary, "").as_py()
    return WordBatch(
        encoded.dictionary,
        indices[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def filter_by_row_keys(
    docs: DataFrame, row_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose `ROW_KEY` matches a `key` in `row_keys`, preserving all columns.

    If `once` is True, also deduplicate rows that have the same id and text.
    """
    matched = docs.select(*named(key=ROW_KEY, document="struct(*)")).join(
        row_keys.select("key"), "key", "left_semi"
    )
    return (first_per_group(matched, ["key"], ["key"]) if once else matched).select(
        "document.*"
    )
