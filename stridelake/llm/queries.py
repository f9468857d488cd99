"""Queries that run each corpus operator with its production parameters, given a SparkSession and a data directory.

The directory contains `documents.parquet`, `pages.parquet` and `labels.parquet`. For operators that produce text
or token ids, the query reports their sizes and digests.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import named
from stridelake.llm.exact_dedup import find_exact_duplicates
from stridelake.llm.html_extraction import extract_main_text
from stridelake.llm.jaccard_join import find_near_duplicates
from stridelake.llm.mixing import assign_cyclic_weights, plan_mix
from stridelake.llm.packing import pack_documents
from stridelake.llm.quality_classifier import score_quality, train_quality_model
from stridelake.llm.quality_rules import evaluate_quality
from stridelake.llm.suffix_dedup import remove_repeated_passages
from stridelake.llm.token_files import read_token_files, write_token_files
from stridelake.llm.tokenization import Vocabulary
from stridelake.llm.url_filter import (
    SiteRule,
    classify_urls,
    mine_block_rules,
    parse_urls,
    assign_seed_labels,
)
from stridelake.sources.scratch import scratch_folder

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5

# Selects the third of the documents whose labels are held out from classifier training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
    doc_id = min(doc_id) OVER alike AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS normalised FROM documents)
WINDOW alike AS (PARTITION BY normalised)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, stored as either a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used to encode training data from $TOKENIZER_DIR."""
    return Vocabulary.from_file("word_bpe_49k.json", end_id=2)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    packed = pack_documents(docs, training_vocabulary())
    return packed.select(
        "doc_id",
        "start",
        "length",
        *named(ids_crc32="crc32(ids)"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rule-based quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    token_dir = out_dir or scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), training_vocabulary(), token_dir
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", *named(ids_crc32="crc32(ids)")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the seed labels."""
    urls = parse_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classify_urls(urls, mine_block_rules(assign_seed_labels(urls)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=False
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4096-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte passages, with a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *named(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier, then return each document's score and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return score_quality(docs, model).select(
        "doc_id",
        *named(held_out=HOLDOUT_CONDITION),
        "score",
        *named(predicted="int(score >= 0.5)"),
    )
