"""Finding the links among sets that know their prefixes, without ever listing pairs of sets as rows.

Sets with the same leading token form bounded blocks, and two blocks meet if they share a prefix token under
every order. Where they meet, the filters are intersected set by set and the survivors verified. Only each
set's number of links and a spanning forest leave the task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, named
from stridelake.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_ragged,
)
from stridelake.llm.shingles import SimilarityConfig
from stridelake.llm.steps import store
from stridelake.operators.frames import union_by_name
from stridelake.operators.linkage import connected_components
from stridelake.operators.skew import join_aggregate
from stridelake.sources.scratch import ScratchSpace

# The mean size of a block is held below both of these.
BLOCK_SETS = 512
BLOCK_TOKENS = 250_000

# A leader with more blocks than this is crowded.
CROWD_BLOCKS = 8


def link_similar_sets(
    sets: DataFrame,
    similarity: SimilarityConfig,
    n_orders: int,
    every_link: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Rows (node, root, n_links) that connect exactly the sets that are linked directly or through others.

    With `every_link` each link is verified once, and a node's `n_links` add up to the rows it is linked to.
    Otherwise those within a crowd that is known to be connected are skipped, and a group of near copies costs
    time in proportion to its size and not to its square.
    """

    def verified(meetings: DataFrame) -> DataFrame:
        verify = partial(_verify_block_pairs, similarity=similarity)
        return store(
            map_batches(meetings, verify, "node bigint, root bigint, n_links bigint"),
            scratch,
        )

    blocks = store(
        _build_blocks(sets.select("*", *named(crowd="bigint(NULL)"))), scratch
    )
    crowded = blocks.filter(f"n_blocks > {CROWD_BLOCKS}")
    links = []
    if not every_link and not crowded.isEmpty():
        links.append(
            verified(_join_block_pairs(crowded, _pair_with_leader_blocks(crowded)))
        )
        regrouped = store(
            _build_blocks(_reblock_by_component(crowded, assign_components(links[0]))),
            scratch,
        )
        blocks = union_by_name(
            [blocks.filter(f"n_blocks <= {CROWD_BLOCKS}"), regrouped]
        )
    return union_by_name(
        [
            *links,
            verified(
                _join_block_pairs(
                    blocks, _find_candidate_block_pairs(blocks, similarity, n_orders)
                )
            ),
        ]
    )


def assign_components(links: DataFrame) -> DataFrame:
    """A `component` for each `node` that has links."""
    return connected_components(
        links.filter("node != root").selectExpr("node AS a", "root AS b")
    )


def _build_blocks(sets: DataFrame) -> DataFrame:
    """Gather the sets of each leader as the `members` of as many blocks as keep the blocks small."""
    n_blocks = f"ceil(greatest(count(*) / {BLOCK_SETS}, sum(size) / {BLOCK_TOKENS}))"
    salted = join_aggregate(
        sets, sets.groupBy("leader").agg(*named(n_blocks=n_blocks)), ["leader"]
    )
    # Grouping by leader and salt as two columns would be content with the join's partitioning by leader alone.
    return salted.groupBy(
        *named(salted_leader="xxhash64(leader, pmod(xxhash64(node), n_blocks))")
    ).agg(
        *named(
            block="min(node)",
            leader="min(leader)",
            n_blocks="max(n_blocks)",
            crowd="IF(count(crowd) = count(*) AND min(crowd) = max(crowd), min(crowd), NULL)",
            n_tokens="sum(size)",
            least_size="min(size)",
            most_shared="max(length(tokens)) DIV 8",
            members="collect_list(struct(node, copies, size, prefixes, tokens))",
        )
    )


def _prefix_tokens(order: int) -> str:
    return f"array_distinct(flatten(transform(members, member -> member.prefixes[{order}])))"


def _pair_with_leader_blocks(blocks: DataFrame) -> DataFrame:
    """Each block is the `guest` of one `host` block of every leader that occurs in its prefixes."""
    hubs = blocks.groupBy("leader").agg(*named(host="min(block)"))
    postings = blocks.select(
        *named(guest="block", leader=f"explode({_prefix_tokens(0)})")
    )
    return join_aggregate(postings, hubs, ["leader"]).filter("guest != host")


def _reblock_by_component(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """The blocks' sets under new leaders: one for each `crowd`, a component that fills a block, and some for the rest.

    The rest are divided by how much of them is shared, so that those too unlike to link are ruled out by the block.
    """
    large = components.groupBy("component").count().filter(f"count >= {BLOCK_SETS}")
    crowds = join_aggregate(components, large, ["component"]).select(
        "node", *named(crowd="component")
    )
    leader = "coalesce(crowd, xxhash64(leader, floor(50 * length(tokens) / 8 / size)))"
    sets = blocks.selectExpr("leader", "inline(members)").join(crowds, "node", "left")
    return sets.select(*sets.drop("leader").columns, *named(leader=leader))


def _find_candidate_block_pairs(
    blocks: DataFrame, similarity: SimilarityConfig, n_orders: int
) -> DataFrame:
    """The blocks that share a prefix token under every order and are not of one crowd, the smaller as the `guest`.

    A crowd is a single side of the join however many blocks it has, so its own pairs are never formed.
    """
    postings = blocks.selectExpr(
        "coalesce(crowd, block) AS side",
        "struct(n_tokens, block, least_size, most_shared) AS holder",
        f"posexplode(array({', '.join(map(_prefix_tokens, range(n_orders)))})) AS (ordering, prefix)",
    ).selectExpr("side", "holder", "ordering", "explode(prefix) AS token")
    sides = postings.select("ordering", "token", "side").distinct()
    callers = postings.withColumnsRenamed({"side": "own_side", "holder": "caller"})

    overlap = "least(caller.most_shared, holder.most_shared)"
    union = f"caller.least_size + holder.least_size - {overlap}"
    return (
        join_aggregate(callers, sides, ["ordering", "token"])
        .filter("own_side < side")
        .join(postings, ["ordering", "token", "side"])
        .filter(f"{overlap} >= {literal(similarity.threshold - 1e-6)} * ({union})")
        .groupBy(
            *named(
                guest="least(caller, holder).block",
                host="greatest(caller, holder).block",
            )
        )
        .agg(*named(orders_shared="bit_count(bit_or(shiftleft(1, ordering)))"))
        .filter(f"orders_shared = {n_orders}")
    )


def _join_block_pairs(blocks: DataFrame, visits: DataFrame) -> DataFrame:
    """The `hosts` and `guests` of each visit, and each block without guests unless it is connected already.

    The guest travels to the host, so a host is shuffled once however many it meets.
    """
    between = (
        visits.join(blocks.select(*named(guest="block", guests="members")), "guest")
        .join(blocks.select(*named(host="block", hosts="members")), "host")
        .select("hosts", "guests")
    )
    return union_by_name(
        [
            between,
            blocks.filter("size(members) > 1 AND crowd IS NULL").select(
                *named(hosts="members")
            ),
        ]
    )


def _verify_block_pairs(
    meetings: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    found = [
        _verify_block_pair(hosts.values, guests.values, similarity)
        for hosts, guests in zip(*meetings.columns)
    ]
    return dict(zip(["node", "root", "n_links"], map(np.concatenate, zip(*found))))


def _verify_block_pair(
    hosts: pa.StructArray, guests: pa.StructArray | None, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """For each set with a link in this meeting: its node, the smallest node it reaches here, and its links to rows."""
    if guests is None:
        members, pairs = hosts, np.array(np.triu_indices(len(hosts), 1))
    else:
        members = pa.concat_arrays([hosts, guests])
        pairs = np.mgrid[: len(hosts), len(hosts) : len(members)].reshape(2, -1)
    nodes, copies, sizes = (
        members.field(name).to_numpy() for name in ("node", "copies", "size")
    )
    tokens, offsets = unpack_ragged(members.field("tokens"), np.uint64)

    def reaching_threshold(overlaps: np.ndarray) -> np.ndarray:
        return pairs.compress(
            overlaps >= similarity.least_overlap(sizes[pairs].sum(axis=0) - overlaps),
            axis=1,
        )

    pairs = reaching_threshold(np.diff(offsets)[pairs].min(axis=0))
    prefixes = members.field("prefixes").flatten()
    n_orders = len(prefixes) // len(members)
    owners, orders = np.divmod(
        offsets_to_row_indices(prefixes.offsets.to_numpy()), n_orders
    )
    prefix_tokens = prefixes.flatten().to_numpy()
    for order in range(n_orders):
        pairs = pairs.compress(
            _count_overlaps(
                prefix_tokens[orders == order], owners[orders == order], pairs
            )
            > 0,
            axis=1,
        )
    pairs = reaching_threshold(
        _count_overlaps(tokens, offsets_to_row_indices(offsets), pairs)
    )

    n_links = np.bincount(
        pairs.ravel(), copies[pairs[::-1]].ravel(), len(nodes)
    ).astype(np.int64)
    linked = n_links > 0
    return nodes[linked], _find_component_roots(nodes, pairs)[linked], n_links[linked]


def _count_overlaps(
    tokens: np.ndarray, owners: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """How many tokens each pair of owners shares, from bit sets over the tokens that have two owners or more."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    if not len(overlaps):
        return overlaps
    _, distinct, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[distinct] > 1
    columns = lengths_to_offsets(counts > 1)[distinct[is_shared]]
    bits = np.zeros((owners[-1] + 1, columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits,
        (owners[is_shared], columns >> 6),
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    step = 2**17 // bits.shape[1] + 1
    for start in range(0, len(overlaps), step):
        left, right = pairs[:, start : start + step]
        overlaps[start : start + step] = np.bitwise_count(
            bits.take(left, 0) & bits.take(right, 0)
        ).sum(axis=1)
    return overlaps


def _find_component_roots(nodes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Hook the larger root of every open pair onto the smaller and flatten the trees, until no pair is open."""
    ascending, ranks = np.unique(nodes, return_inverse=True)
    parents = np.arange(len(nodes))
    ends = ranks[pairs]
    while ends.size:
        np.minimum.at(parents, ends.max(axis=0), ends.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        ends = parents[ends]
        ends = ends[:, ends[0] != ends[1]]
    return ascending[parents[ranks]]
