"""Cluster directly or transitively linked rows without enumerating row pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.sql import CUMULATIVE_FRAME, literal, named, over
from stridelake.operators.frames import union_by_name
from stridelake.operators.skew import join_aggregate
from stridelake.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Iterations alternate between merging each node into its smallest neighbour and into the one with the lowest
    hash. The former contracts a star centred on its smallest node in one step. The latter shrinks any graph by
    a constant factor, so long chains need only logarithmically many iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        while True:
            mappings.append(
                scratch.materialize(_select_merge_targets(edges, len(mappings)))
            )
            for endpoint in ("a", "b"):
                endpoint_labels = mappings[-1].selectExpr(
                    f"node AS {endpoint}", "component"
                )
                edges = (
                    edges.join(endpoint_labels, endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("component", endpoint)
                )
            remaining = edges.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges = scratch.materialize(remaining.distinct())
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.selectExpr("node AS _merged", "component AS _final")
            labels = (
                mapping.withColumnRenamed("component", "_merged")
                .join(final_labels, "_merged", "left")
                .selectExpr("node", "coalesce(_final, _merged) AS component")
            )
        return materialize(labels)


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    node_priority, neighbour_priority = (
        f"struct({f'xxhash64({endpoint}, {iteration})' if iteration % 2 else endpoint} AS draw, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    return neighbours.groupBy("node").agg(
        *named(component=f"min(least({node_priority}, {neighbour_priority})).id")
    )


def group_by_ratio(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    measures: tuple[str, str],
    ratio: float,
) -> DataFrame:
    """Add `group_id`, the minimum `id_col` value in each cluster of transitively linked rows.

    Two rows with the same key are linked if, for both positive measures, the larger value is at most `ratio`
    times the smaller. On a logarithmic grid slightly finer than that ratio, rows in one cell are always linked,
    so only cells need to be connected, and each cell has few neighbours regardless of its row count.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio}")
    x, y = measures
    cell_keys = [*keys, "_column", "_row"]
    bucketed = df.select(
        "*",
        *named(_x=x, _y=y, _column=_log_bucket(x, ratio), _row=_log_bucket(y, ratio)),
    )
    cells = bucketed.groupBy(*cell_keys).agg(*named(node=f"min({id_col})"))
    rows = materialize(join_aggregate(bucketed, cells, cell_keys))

    components = connected_components(materialize(_build_cell_edges(rows, keys, ratio)))
    min_nodes = components.groupBy("component").agg(*named(_smallest="min(node)"))
    return rows.join(
        join_aggregate(components, min_nodes, ["component"]), "node", "left"
    ).select(*df.columns, *named(group_id="coalesce(_smallest, node)"))


def _log_bucket(value: str, ratio: float) -> str:
    return f"floor(ln({value}) / {literal(0.99 * math.log(ratio))})"


def _build_cell_edges(df: DataFrame, keys: Sequence[str], ratio: float) -> DataFrame:
    """Build edges between grid cells that contain a linked pair of rows.

    Each point emits a probe row for every cell in range, in its own grid column and to the right. A probe
    sorts at the maximum x it can link to, so the cell's preceding points are within range on x, and
    their minimum and maximum y determine whether any of them is also within range on y.
    """
    ratio_sql = literal(ratio)
    points = df.select(*keys, "_column", "_row", "node", "_x", "_y").distinct()
    cell_points = points.selectExpr(
        *keys, "_column", "_row", "_x", "_y AS _resident_y", "node AS _resident"
    )

    last_column = f"least({_log_bucket(f'_x * {ratio_sql}', ratio)}, _column + 2)"
    first_row = (
        f"greatest({_log_bucket(f'_y / {ratio_sql} * (1 - 1e-12)', ratio)}, _row - 2)"
    )
    last_row = f"least({_log_bucket(f'_y * {ratio_sql}', ratio)}, _row + 2)"
    probes = (
        points.select(
            "*", *named(_to_column=f"explode(sequence(_column, {last_column}))")
        )
        .select("*", *named(_to_row=f"explode(sequence({first_row}, {last_row}))"))
        .filter("_to_column > _column OR _to_row > _row")
        .select(
            *keys,
            "_y",
            *named(
                _column="_to_column", _row="_to_row", _x=f"_x * {ratio_sql}", a="node"
            ),
        )
    )

    window = over([*keys, "_column", "_row"], ["_x", "a NULLS FIRST"], CUMULATIVE_FRAME)
    running_aggs = named(
        b=f"max(_resident) {window}",
        _low=f"min(_resident_y) {window}",
        _high=f"max(_resident_y) {window}",
    )
    return (
        union_by_name([cell_points, probes])
        .select("a", "_y", *running_aggs)
        .filter(f"_low <= {ratio_sql} * _y AND _y <= {ratio_sql} * _high")
        .select("a", "b")
        .distinct()
    )
