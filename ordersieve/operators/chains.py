"""Resolve chains of links, such as successive account merges, to their terminal nodes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.joins import fits_broadcast, join_lookup
from ordersieve.sources.workspace import materialize, scratch_space

_HOPS_PER_BROADCAST = 7


def resolve_chain_ends(
    df: DataFrame,
    node_col: str,
    link_col: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Map each linked node to the end of its chain, returned in ``link_col``. ``node_col`` must be unique.

    A chain ends at an id that has a null link or no row. Nodes whose chain leads into a cycle are dropped.

    Uses pointer jumping: each iteration at least doubles the distance covered, so a chain of n links takes about
    log2(n) iterations. Once an iteration resolves no new nodes, only cycles remain. Intermediate tables are deleted,
    and only the result is persisted, using ``store``.
    """
    edges = df.where(F.col(link_col).isNotNull())
    with scratch_space(df.sparkSession) as scratch:
        pointers, num_unresolved = (
            scratch.store(
                edges.select(node_col, link_col, F.lit(False).alias("_ended"))
            ),
            None,
        )
        while True:
            pointers = scratch.store(
                _jump_pointers(pointers, node_col, link_col).unionByName(
                    pointers.where("_ended")
                )
            )
            prev_unresolved, num_unresolved = (
                num_unresolved,
                pointers.where("NOT _ended").count(),
            )
            if num_unresolved in (0, prev_unresolved):
                return store(pointers.where("_ended").select(node_col, link_col))


def _jump_pointers(pointers: DataFrame, node_col: str, link_col: str) -> DataFrame:
    successors = pointers.toDF(link_col, "_next_link", "_next_ended")
    updated_cols = [
        node_col,
        F.coalesce("_next_link", link_col).alias(link_col),
        F.expr("coalesce(_next_ended, true) AS _ended"),
    ]
    unresolved = pointers.where("NOT _ended")
    if not fits_broadcast(successors):
        return join_lookup(
            unresolved, successors, [link_col], spread_by=[node_col]
        ).select(*updated_cols)
    # Extra broadcast joins need no shuffle and reduce the number of iterations.
    for _ in range(_HOPS_PER_BROADCAST):
        unresolved = unresolved.join(F.broadcast(successors), link_col, "left").select(
            *updated_cols
        )
    return unresolved
