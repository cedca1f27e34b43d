"""Exact distinct counts of integer ids that shuffle far less data than ``count_distinct``.

Group by ``id_block``, aggregate with ``count_distinct_in_block`` and sum the counts. Each block of 64 consecutive ids
is shuffled as one bitmask, so sequential ids compress 64x and sparse ids cost the same as with ``count_distinct``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.columns import named


def id_block(name: str) -> Column:
    """Return the block index of an id, or null if the id is null."""
    return F.shiftright(named(name), 6)


def block_id_bitmask(name: str) -> Column:
    """Aggregate the ids in one block into a bitmask; null for the null block."""
    return F.bit_or(
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), named(name).bitwiseAND(63).cast("int")
        )
    )


def count_distinct_in_block(name: str) -> Column:
    """Aggregate the ids in one block into a distinct count; null for the null block."""
    return F.bit_count(block_id_bitmask(name))
