"""Route cells from many senders to many shards with a multi-hop shuffle of bounded fan-out.

On a large corpus, writing directly to every shard would produce one cell per record. With more than ``FAN_OUT`` shards,
records therefore pass through relays, each serving a range of shards for a subset of the senders. A relay receives
about as much data as one sender holds, merges duplicate records, and repartitions them within its range.
"""

import math
import zlib
from typing import NamedTuple

import numpy as np

FAN_OUT = 8192
"""Maximum number of cells that a sender or relay writes at once."""


class Hop(NamedTuple):
    """One routing stage over ``shards`` shards. Each receiver serves ``span`` shards, which is 1 in the last hop."""

    shards: int
    span: int

    def receivers(self, target_shards: np.ndarray, sender: int) -> np.ndarray:
        """Return the receiver for each of this sender's records, given their ``target_shards``."""
        return (
            target_shards // self.span * self.span
            + zlib.crc32(sender.to_bytes(8)) % self.span
        )


def plan_hops(num_shards: int) -> list[Hop]:
    """Plan the fewest hops that reach all shards, each with about the same fan-out."""
    num_hops = 1
    while FAN_OUT**num_hops < num_shards:
        num_hops += 1
    fan_out = min(math.ceil(num_shards ** (1 / num_hops)), FAN_OUT)
    return [
        Hop(num_shards, fan_out**hops_left) for hops_left in reversed(range(num_hops))
    ]
