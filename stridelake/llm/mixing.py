"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target determines the expected number of copies of each of its documents. The integer part is always
included. The fractional parts are rounded pairwise: probability is randomly transferred between two documents,
preserving their combined expected word count, until one reaches 0 or 1 (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). Sampling runs within the bounded leaves of a
reduction tree, and each node passes its one unresolved document to its parent. A source therefore deviates from
its target only by the rounding error of its last unresolved document.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, literals, named
from stridelake.llm.batches import Columns, columns_of, map_groups
from stridelake.llm.documents import DOC_ID, TEXT, words_sql
from stridelake.llm.steps import get_shuffle_partitions, store
from stridelake.operators.frames import union_by_name
from stridelake.operators.ordered import BlockOrder, with_row_number
from stridelake.sources.scratch import ScratchSpace

LEAF_DOCUMENTS = 1024
FAN_IN = 256

# Structs compare equal even when their fields are null, so these join keys are null-safe.
_SOURCE_KEY = "named_struct('source', string(source))"
_SAMPLING_UNIT_KEY = f"named_struct('doc_id', {DOC_ID}, 'source', string(source), 'text_hash', xxhash64({TEXT}))"
_PIVOTAL_UNIT_SCHEMA = (
    "unit struct<doc_id: bigint, source: string, text_hash: bigint>, source string, size bigint, n_rows bigint, "
    "source_size bigint, target double, certain bigint, chance double, draw bigint, node bigint"
)
# Rows with the same id, source and text form one sampling unit. Its copies are distributed round-robin across
# its rows, which are numbered from 0.
_ROW_COPIES = "(copies DIV n_rows + int(number < copies % n_rows))"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` in `docs` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    sources = docs.select(*named(source="string(source)")).distinct()
    ordered = sources.orderBy(sources.source.asc_nulls_last()).selectExpr(
        "*", "monotonically_increasing_id() AS place"
    )
    numbered = with_row_number(
        store(ordered), [], BlockOrder(("place",)), "number", start=0
    )
    return numbered.select(
        "source",
        *named(weight=f"array({literals(map(float, cycle))})[number % {len(cycle)}]"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (doc_id, text, source) to include in the mix.

    Returns one row per input row: doc_id, size, source_size, target, taken, copies, source.

    Sizes are in words. A budget of `volume` times the total word count is allocated in proportion to each
    `source`'s `weight` in `weights`. Targets are capped at `max_copies` times the source size, and the excess is
    redistributed by weight. A source's total `taken` is within half a document of its target.

    Null is treated as a regular source, and sources without a weight are not sampled. Texts with no words have
    size 0 and are never sampled. Rows with the same id, source and text are each counted, and their copy counts
    differ by at most one. The result depends only on the rows and `seed`. Empty input returns no rows.
    """
    rows = _explode_units(_sample_units(docs, weights, volume, max_copies, seed))
    sample_columns = named(taken=f"size * {_ROW_COPIES}", copies=_ROW_COPIES)
    return rows.select(
        "unit.doc_id", "size", "source_size", "target", *sample_columns, "unit.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated by its copy count from `plan_mix`.

    When copies do not divide evenly among rows with the same id, source and text, the rows read first get the
    remainder.
    """
    sampled = (
        _sample_units(docs, weights, volume, max_copies, seed)
        .filter("copies > 0")
        .select("unit", "copies", "n_rows")
    )
    keyed = docs.select(*named(unit=_SAMPLING_UNIT_KEY, document="struct(*)"))
    uneven = sampled.filter("copies % n_rows > 0")
    rows = keyed.join(sampled.filter("copies % n_rows = 0"), "unit").select(
        "*", *named(number="0L")
    )
    if not uneven.isEmpty():
        # Materialize these units so Spark can tell whether to broadcast them and avoid shuffling the texts again.
        indexed = store(
            keyed.join(store(uneven), "unit").select(
                "*", *named(place="monotonically_increasing_id()")
            )
        )
        rows = union_by_name(
            [
                rows,
                with_row_number(
                    indexed, ["unit"], BlockOrder(("place",)), "number", start=0
                ),
            ]
        )
    return rows.select(
        "document", *named(_copy=f"explode(array_repeat(0, int({_ROW_COPIES})))")
    ).select("document.*")


def compute_source_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to materialized `sources`, which must have `source_size` and `weight` columns.

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap. Each
    iteration runs one aggregation.
    """
    cap = f"double({max_copies} * source_size)"
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = f"weight > 0 AND {cap} <= {literal(words_per_weight)} * weight"
        n_capped, remaining_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{literal(float(volume))} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "*",
                *named(target=f"least({cap}, {literal(words_per_weight)} * weight)"),
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def pivotal_sample(
    probs: Sequence[float], sizes: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one inclusion probability to 0 or 1, given one uniform random draw per item.

    Preserves the expected value of each probability and the size-weighted sum of the probabilities.
    """
    probs, pivot = list(probs), None
    for current, (size, draw) in enumerate(zip(sizes, draws)):
        if not 0 < probs[current] < 1:
            continue
        if pivot is not None:
            pivot_gain = min((1 - probs[pivot]) * sizes[pivot], probs[current] * size)
            current_gain = min((1 - probs[current]) * size, probs[pivot] * sizes[pivot])
            transfer = (
                pivot_gain
                if draw * (pivot_gain + current_gain) < current_gain
                else -current_gain
            )
            probs[pivot] = _snap_probability(probs[pivot] + transfer / sizes[pivot])
            probs[current] = _snap_probability(probs[current] - transfer / size)
        pivot = next(
            (i for i in (pivot, current) if i is not None and 0 < probs[i] < 1), None
        )
    return probs


def _sample_units(
    docs: DataFrame, weights: DataFrame, volume: float, max_copies: int, seed: int
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError(
            f"volume must not be negative nor max_copies below 1, got {volume} and {max_copies}"
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = docs.select(
            *named(
                unit=_SAMPLING_UNIT_KEY,
                origin=_SOURCE_KEY,
                size=f"bigint(size({words_sql(TEXT)}))",
            )
        )
        units = store(
            doc_sizes.groupBy("unit", "origin", "size").agg(*named(n_rows="count(*)")),
            scratch,
        )
        sources = store(_summarize_weighted_sources(units, weights), scratch)
        (n_nodes,) = sources.selectExpr("coalesce(max(n_leaves), 1)").first()

        expected_copies = "IF(size = 0, 0, target / source_size * n_rows)"
        candidates = units.join(
            compute_source_targets(sources, volume, max_copies), "origin"
        ).select(
            *("unit", "origin.source", "size", "n_rows", "source_size", "target"),
            *named(
                certain=f"floor({expected_copies})",
                chance=f"{expected_copies} % 1",
                draw=f"xxhash64(unit, {seed})",
            ),
            *named(node=f"pmod(xxhash64({seed}, unit), n_leaves)"),
        )
        resolved = []
        while True:
            sample_node = partial(_pivotal_sample_node, level=len(resolved))
            candidates = map_groups(
                candidates, ["source", "node"], sample_node, _PIVOTAL_UNIT_SCHEMA
            )
            if n_nodes == 1:
                break
            candidates = store(candidates, scratch)
            resolved.append(candidates.filter("chance IN (0, 1)"))
            candidates, n_nodes = candidates.filter("chance NOT IN (0, 1)"), math.ceil(
                n_nodes / FAN_IN
            )

        # Round each source's last unresolved document to the nearest integer, which halves the worst-case error
        # compared with a final random draw.
        rounded = union_by_name([*resolved, candidates]).select(
            "*", *named(copies="certain + int(chance >= 0.5)")
        )
        return store(
            rounded.select("unit", "size", "n_rows", "source_size", "target", "copies")
        )


def _explode_units(units: DataFrame) -> DataFrame:
    """Explode each unit into `n_rows` rows indexed by `number`, repartitioning large units in chunks to avoid skew."""
    small_units = units.filter(f"n_rows <= {LEAF_DOCUMENTS}").select(
        "*", *named(first="0L")
    )
    large_units = (
        units.filter(f"n_rows > {LEAF_DOCUMENTS}")
        .select(
            "*", *named(first=f"explode(sequence(0, n_rows - 1, {LEAF_DOCUMENTS}))")
        )
        .repartition(get_shuffle_partitions(units), "unit", "first")
    )
    row_numbers = f"sequence(first, least(first + {LEAF_DOCUMENTS}, n_rows) - 1)"
    return union_by_name([small_units, large_units]).select(
        "*", *named(number=f"explode({row_numbers})")
    )


def _summarize_weighted_sources(units: DataFrame, weights: DataFrame) -> DataFrame:
    totals = units.groupBy("origin").agg(
        *named(
            source_size="sum(size * n_rows)",
            n_leaves=f"ceil(count(*) / {LEAF_DOCUMENTS})",
        )
    )
    source_weights = weights.groupBy(*named(origin=_SOURCE_KEY)).agg(
        *named(weight="sum(double(weight))")
    )
    return totals.join(source_weights, "origin", "left").select(
        *totals.columns, *named(weight="greatest(weight, 0)")
    )


def _pivotal_sample_node(node: pa.RecordBatch, level: int) -> Columns:
    """Run pivotal sampling on one tree node, largest documents first so the unresolved one tends to be small."""
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    draws = np.random.default_rng([node["draw"][0].as_py() % 2**64, level]).random(
        len(node)
    )
    probs = pivotal_sample(
        node["chance"].to_numpy().tolist(),
        node["size"].to_numpy().tolist(),
        draws.tolist(),
    )
    return columns_of(node) | {
        "chance": probs,
        "node": node["node"].to_numpy() // FAN_IN,
    }


def _snap_probability(chance: float) -> float:
    return float(round(chance)) if abs(chance - round(chance)) < 1e-12 else chance
