"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets meet the similarity threshold, their prefixes overlap under any global token ordering. A candidate
pair is therefore verified only if it shares a prefix token under every ordering used
(Rong et al., "Efficient and scalable processing of string similarity join", 2013).

1. Prefilter in hash order. This needs no statistics and prunes nearly every document without a match,
   while shuffling only a third of its shingles.
2. Deduplicate identical sets and count token frequencies in the remaining sets.
3. Build prefixes under three rarest-first orderings, which keeps boilerplate out of the prefixes.
4. In `set_blocks`, intersect those prefix filters, first per block and then per set, and verify the candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.llm.batches import (
    Columns,
    chain_hash,
    columns_of,
    lengths_to_offsets,
    pack_ragged,
    ranges,
    unpack_ragged,
)
from stridelake.llm.census import hash_rows, map_with_counts
from stridelake.llm.documents import ROW_KEY, ROW_KEY_TYPE, TEXT, filter_by_row_keys
from stridelake.llm.set_blocks import assign_components, link_similar_sets
from stridelake.llm.shingles import SimilarityConfig, compute_shingle_sets
from stridelake.llm.steps import store
from stridelake.operators.dedupe import first_per_group
from stridelake.operators.skew import join_aggregate
from stridelake.sources.scratch import ScratchSpace

# Log base used to bucket token frequencies in each rarest-first ordering. Each ordering breaks ties with its own hash.
FREQUENCY_STEPS = (2.0, 1.25, 3.0)

# Extend the hash-order prefix by one token for every this many tokens in the set. The required overlap grows by the
# same amount, so a common line or passage is no longer enough to pass (Wang, Li and Feng, "Can we beat the prefix
# filtering?", 2012).
PREFILTER_EXTENSION = 10


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the row's connected component, including its own. Texts without words have
    no shingles and never match, even each other. Rows with duplicate or null ids are treated as ordinary documents;
    null ids sort last. Empty input returns no rows. Shingles are compared by their 64-bit hashes.

    `n_links` is the number of other rows that a row directly matches. It requires verifying every link, up to
    n * n / 2 for a group of n distinct near duplicates. Set `count_links=False` to omit the column and skip that work.
    """
    clustered = _cluster_documents(docs, similarity, count_links).select(
        "key.doc_id", "*", *named(component_id="senior.doc_id")
    )
    return clustered.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, returning the row with the smallest id in each `find_near_duplicates` component, unchanged."""
    return filter_by_row_keys(
        docs,
        _cluster_documents(docs, similarity, count_links=False).filter("key = senior"),
        once=True,
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `senior` (the smallest key in its component) and optionally `n_links`."""
    texts = docs.select(*named(key=ROW_KEY, text=TEXT))
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = _prefilter_candidates(texts, similarity, scratch)
        agg_exprs = named(
            node="min(row)",
            key="min(key)",
            copies="count(*)",
            passes="bool_and(passes)",
        )
        sets = store(
            rows.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs), scratch
        )
        ordered_sets = _build_ordered_sets(
            texts, sets.filter("passes"), similarity, scratch
        )
        links = link_similar_sets(
            ordered_sets, similarity, len(FREQUENCY_STEPS), count_links, scratch
        )

        members = sets.join(assign_components(links), "node").select(
            "node", "component", "key"
        )
        canonical_keys = join_aggregate(
            members,
            members.groupBy("component").agg(*named(senior="min(key)")),
            ["component"],
        )
        set_results = (
            sets.join(canonical_keys.select("node", "senior"), "node", "left")
            .join(
                links.groupBy("node").agg(*named(n_links="sum(n_links)")),
                "node",
                "left",
            )
            .select(
                "digest",
                *named(
                    senior="coalesce(senior, key)",
                    n_links="coalesce(n_links, 0) + copies - 1",
                ),
            )
        )
        result_columns = named(
            senior="coalesce(senior, key)",
            **({"n_links": "coalesce(n_links, 0)"} if count_links else {}),
        )
        return store(
            rows.join(set_results, "digest", "left").select(
                "key", "n_shingles", *result_columns
            )
        )


def _min_prefix_overlap(sizes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return, for each set size, the minimum number of extended-prefix tokens shared with any matching set."""
    return np.minimum(1 + sizes // PREFILTER_EXTENSION, similarity.least_overlap(sizes))


def _prefilter_candidates(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute each row's set size and digest, and flag rows whose hash-order prefix overlaps enough with other prefixes."""

    def hash_prefixes(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = compute_shingle_sets(batch["text"], similarity.width)
        sizes = np.diff(offsets)
        prefix_lengths = (
            sizes
            - similarity.least_overlap(sizes)
            + _min_prefix_overlap(sizes, similarity)
        )
        return {
            "key": batch["key"],
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(row_tokens)
                for row_tokens in np.split(tokens, offsets[1:-1])
            ],
            "hashes": pack_ragged(
                tokens[ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
        }

    def flag_candidates(batch: pa.RecordBatch, counts: np.ndarray) -> Columns:
        n_shared = np.diff(
            lengths_to_offsets(counts > 1)[lengths_to_offsets(batch["n_hashes"])]
        )
        min_match_sizes = similarity.least_overlap(batch["n_shingles"].to_numpy())
        return columns_of(batch) | {
            "passes": n_shared >= _min_prefix_overlap(min_match_sizes, similarity)
        }

    columns = f"key {ROW_KEY_TYPE}, n_shingles bigint, digest binary"
    with ScratchSpace(texts.sparkSession) as hash_scratch:
        flagged = map_with_counts(
            hash_rows(texts, hash_prefixes, columns, hash_scratch),
            flag_candidates,
            f"{columns}, passes boolean",
        )
        return store(
            flagged.select("*", *named(row="monotonically_increasing_id()")), scratch
        )


def _build_ordered_sets(
    texts: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the remaining candidate sets with their prefixes under each rarest-first ordering."""

    def hash_sets(batch: pa.RecordBatch) -> Columns:
        return columns_of(batch) | {
            "hashes": pack_ragged(
                *compute_shingle_sets(batch["text"], similarity.width)
            )
        }

    representatives = first_per_group(
        texts.join(sets.select("key", "node", "copies"), "key"), ["key"], ["node"]
    )
    columns = "node bigint, copies bigint"
    output_schema = f"{columns}, size bigint, leader bigint, prefixes array<array<bigint>>, tokens binary"
    with ScratchSpace(texts.sparkSession) as hash_scratch:
        hashed = hash_rows(
            representatives.drop("key"), hash_sets, columns, hash_scratch
        )
        return store(
            map_with_counts(
                hashed, partial(_extract_prefixes, similarity=similarity), output_schema
            ),
            scratch,
        )


def _extract_prefixes(
    sets: pa.RecordBatch, counts: np.ndarray, similarity: SimilarityConfig
) -> Columns:
    """Compute each set's rarest-first prefixes, dropping sets that cannot have a match.

    Tokens unique to one set sort first in every ordering and never match, so they only shorten the prefixes.
    `leader` is the first token in the first prefix's highest frequency bucket. Near duplicates usually share it.
    """
    tokens, offsets = unpack_ragged(sets["hashes"], np.uint64)
    sizes, is_shared = np.diff(offsets), counts > 1
    n_shared = np.diff(lengths_to_offsets(is_shared)[offsets])
    prefix_lengths = n_shared - similarity.least_overlap(sizes) + 1
    is_candidate = prefix_lengths > 0
    token_mask = is_shared & np.repeat(is_candidate, sizes)
    tokens, counts, offsets = (
        tokens[token_mask],
        counts[token_mask],
        lengths_to_offsets(n_shared[is_candidate]),
    )

    frequency_buckets = [
        np.floor(np.log2(counts) / np.log2(step)).astype(np.int64)
        for step in FREQUENCY_STEPS
    ]
    tiebreakers = [
        chain_hash(tokens, np.uint64(seed)) for seed in range(len(FREQUENCY_STEPS))
    ]
    signed_tokens = tokens.view(np.int64)
    leaders, prefixes = [], []
    for start, stop, length in zip(
        offsets[:-1], offsets[1:], prefix_lengths[is_candidate]
    ):
        prefix_indices = [
            start + np.lexsort([tiebreaker[start:stop], buckets[start:stop]])[:length]
            for buckets, tiebreaker in zip(frequency_buckets, tiebreakers)
        ]
        leaders.append(
            signed_tokens[
                prefix_indices[0][np.argmax(frequency_buckets[0][prefix_indices[0]])]
            ]
        )
        prefixes.append([signed_tokens[indices] for indices in prefix_indices])
    prefix_columns = {
        "size": sizes[is_candidate],
        "leader": leaders,
        "prefixes": prefixes,
        "tokens": pack_ragged(tokens, offsets),
    }
    return (
        columns_of(sets.select(["node", "copies"]).filter(is_candidate))
        | prefix_columns
    )
