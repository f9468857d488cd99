import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stridelake.llm import queries, tokenization
from stridelake.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_token_files,
    write_token_files,
)
from stridelake.llm.tokenization import Encoder, Vocabulary, tokenize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.sessions import session_settings

FRAGMENTS = [
    *"aZéÉßÿİΣ×'s.,!#<|>19 \n ̌😀",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_full_word_cache_does_not_affect_encoding(vocabulary, token_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 120)
    encoder = Encoder(vocabulary)
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    byte_vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=50256)
    (row,) = tokenize(
        documents(spark, [(1, "Hello  world")]), byte_vocabulary
    ).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [15496, 220, 995, 50256]


def test_encode_ranks_byte_layout():
    control, data = encode_ranks(np.array([1, 0x0302, 0x060504, 0x0A090807, 11], "<u4"))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_rank_encoding_round_trips(ranks):
    assert (
        decode_ranks(*encode_ranks(np.array(ranks, "<u4")), len(ranks)).tolist()
        == ranks
    )


def test_documents_round_trip_in_order_across_shards(
    spark, vocabulary, token_ids, generated, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *generated]
    output_dir = tmp_path / "token files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), vocabulary, str(output_dir))
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert len(list(output_dir.glob("shards/*.tok"))) > 1
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = Counter((doc_id, *token_ids(text)) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )

    token_counts = Counter(token for _, *ids in expected.elements() for token in ids)
    ranked_tokens = np.fromfile(output_dir / "vocabulary.bin", "<u4").tolist()
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(shard.stat().st_size for shard in output_dir.glob("shards/*.tok"))
        < 1.7 * token_counts.total()
    )


def test_token_file_index_reports_checksum_per_document(
    spark, data_root, generated, token_ids
):
    actual = (
        queries.token_file_index(spark, str(data_root / "sf0.001"))
        .select("doc_id", "ids_crc32")
        .collect()
    )
    assert dict(actual) == {
        doc_id: zlib.crc32(np.array(token_ids(text), "<u4"))
        for doc_id, text in generated
    }


def test_rejects_overwrite_and_detects_corrupt_shard(spark, vocabulary, tmp_path):
    docs_df = documents(spark, [(1, prose(1))])
    output_dir = f"{tmp_path}/tokens"
    write_token_files(docs_df, vocabulary, output_dir)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, vocabulary, output_dir)
    # Truncate the shard to simulate corruption.
    (shard,) = tmp_path.glob("tokens/shards/*.tok")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_empty_dataset(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
