"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from stridelake.functions.sql import named
from stridelake.llm.batches import (
    Columns,
    map_partitions,
    lengths_to_offsets,
    pack_ragged,
    ranges,
    unpack_ragged,
)
from stridelake.llm.documents import DOC_ID, TEXT, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

# Bytes of text encoded per batch. Larger batches have a lower proportion of distinct words.
ENCODE_BATCH_BYTES = 6 << 20

# Maximum words in each worker's token id cache, at about 40 bytes each. The first words seen are mostly frequent ones.
REMEMBERED_WORDS = 1_000_000

# Preprocessing pipeline of a word-level tokenizer: drops whitespace, lowercases and splits words at punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A plain word is a stem of letters that need no normalization beyond lowercasing, plus any trailing punctuation.
_PLAIN_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_PUNCTUATION = '!"#$%&)*,.:;?'
_STEMS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, which is broadcast to executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Read a tokenizer's JSON file from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes batches of texts.

    A word-level tokenizer maps a word to the same ids regardless of context, so each distinct word is
    encoded only once, which is about ten times faster. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._by_word = _is_word_level(self._tokenizer)
        if self._by_word:
            # Fast path: the same model without the expensive preprocessing, for words it would leave unchanged.
            self._bare = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [byte_level, pre_tokenizers.CharDelimiterSplit("Ġ")]
            )
            suffix = self._tokenizer.model.end_of_word_suffix
            self._word_ends = np.array(
                [
                    id_
                    for token, id_ in self._bare.get_vocab().items()
                    if token.endswith(suffix)
                ]
            )
            self._known_stems = pa.array([], pa.large_string())
            self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, followed by the end-of-document id, as a ragged array."""
        if self._by_word:
            words = split_words(texts)
            ids, word_offsets = unpack_ragged(
                self._encode_words(words.vocabulary).take(words.indices), TOKEN_ID_DTYPE
            )
            offsets = word_offsets[words.offsets]
        else:
            ids, offsets = unpack_ragged(self._encode_whole(texts), TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pack_ragged(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Plain words are split into stem and punctuation; others are encoded whole."""
        stems = pc.ascii_rtrim(words, _PLAIN_PUNCTUATION)
        stems = pc.if_else(
            pc.match_substring_regex(stems, _PLAIN_STEM_PATTERN), stems, None
        )
        data, offsets = unpack_ragged(words)
        remainder_starts = (
            offsets[:-1] + pc.binary_length(stems).fill_null(0).to_numpy()
        )
        remainder_lengths = offsets[1:] - remainder_starts
        remainders = pack_ragged(
            data[ranges(remainder_starts, remainder_lengths)],
            lengths_to_offsets(remainder_lengths),
        ).cast(pa.large_string())

        stems = pc.utf8_lower(stems).dictionary_encode()
        remainders = remainders.dictionary_encode()
        return pc.binary_join_element_wise(
            self._recall(stems.dictionary.cast(pa.large_string()))
            .take(stems.indices)
            .fill_null(b""),
            self._encode_whole(remainders.dictionary).take(remainders.indices),
            pa.scalar(b"", pa.large_binary()),
        )

    def _recall(self, stems: pa.Array) -> pa.Array:
        """Return the packed ids of distinct stems, encoding only the cache misses."""
        stem_indices = pc.index_in(self._known_stems, stems).fill_null(-1).to_numpy()
        cache_indices = np.full(len(stems), -1)
        cache_indices[stem_indices[stem_indices >= 0]] = np.flatnonzero(
            stem_indices >= 0
        )
        uncached_stems = stems.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_stems) + np.arange(
            len(uncached_stems)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_stems(uncached_stems)])
        if len(ids) <= REMEMBERED_WORDS:
            self._known_stems, self._known_ids = (
                pa.concat_arrays([self._known_stems, uncached_stems]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode multiple stems per tokenizer call, then split the result at end-of-word token ids."""
        phrases = map(
            " ".join, batched(stems.to_numpy(zero_copy_only=False), _STEMS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._bare.encode_batch_fast([p])[0].ids for p in phrases
            ),
            TOKEN_ID_DTYPE,
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        return (
            pack_ragged(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(stems)
            else self._encode_whole(stems)
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row of `docs` (doc_id, text), returning doc_id and `ids` packed as little-endian uint32.

    The full text is encoded without special tokens, and the end-of-document id is appended. A null or empty text
    is encoded as just the end-of-document id.
    """

    def to_columns(encoded: Iterator[EncodedBatch]) -> Iterator[Columns]:
        return (
            {"doc_id": batch["doc_id"], "ids": pack_ragged(ids, offsets)}
            for batch, ids, offsets in encoded
        )

    return map_encoded(
        docs.select(*named(doc_id=DOC_ID, text=TEXT)),
        vocabulary,
        to_columns,
        "doc_id bigint, ids binary",
    )


def map_encoded(
    texts: DataFrame,
    vocabulary: Vocabulary,
    transform: Callable[[Iterator[EncodedBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Tokenize the `text` column and pass each partition to `transform` as batches with their ragged token ids."""
    # Workers reuse a broadcast value across a job's tasks, so the encoder is cached in it. The value is a plain
    # dict because deserializing one of this package's classes would require installing the package on the workers.
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(asdict(vocabulary))

    def encode(batch: pa.RecordBatch) -> EncodedBatch:
        worker_state = vocabulary_broadcast.value
        if "encoder" not in worker_state:
            # Spark already runs a task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(Vocabulary(**worker_state))
        return batch, *worker_state["encoder"].encode(batch["text"])

    return map_partitions(
        texts,
        lambda batches: transform(map(encode, batches)),
        schema,
        ENCODE_BATCH_BYTES,
    )


def _is_word_level(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object, name: str) -> list | None:
        return (
            None
            if component is None
            else json.loads(component.__getstate__()).get(name)
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _WORD_LEVEL_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        # Added tokens must not span multiple words or match inside a plain word.
        and all("<" in token and len(token.split()) == 1 for token in added_tokens)
    )
