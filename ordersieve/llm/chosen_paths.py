"""Trees for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node is identified by the hash of its path. That hash selects ``1 / threshold`` MinHash tokens on average, and each
document in the node is routed to one child per selected token. Two documents at the similarity threshold therefore
share one node per level on average, while less similar ones diverge quickly. A document's paths depend only on its
tokens.
"""

import math

import numpy as np

from ordersieve.llm.shingles import NUM_MINHASHES
from ordersieve.llm.words import combine


def root_nodes(num_trees: int) -> np.ndarray:
    return combine(np.zeros(num_trees, np.uint64), np.arange(num_trees))


def descend(
    signatures: np.ndarray,
    doc_indices: np.ndarray,
    nodes: np.ndarray,
    threshold: float,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Route documents (rows of ``signatures``) down ``levels`` levels; return their indices and the nodes reached."""
    for _ in range(levels):
        fork_indices = np.flatnonzero(nodes >> 32 < (1 / threshold - 1) * 2**32)
        minhash_indices = (
            np.concatenate((nodes, nodes[fork_indices] >> 16)) % NUM_MINHASHES
        )
        doc_indices = np.concatenate((doc_indices, doc_indices[fork_indices]))
        nodes = np.concatenate((nodes, ~nodes[fork_indices]))
        nodes = combine(nodes, signatures[doc_indices, minhash_indices])
    return doc_indices, nodes


def num_trees_for_recall(recall: float, threshold: float, depth: int) -> int:
    """Return the number of trees needed for a pair at the threshold to collide at ``depth`` with probability ``recall``.

    All trees sample from the same MinHash tokens, so the probability is averaged over the number the pair shares.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )
    binomial_pmf = [
        math.comb(NUM_MINHASHES, n)
        * threshold**n
        * (1 - threshold) ** (NUM_MINHASHES - n)
        for n in range(NUM_MINHASHES + 1)
    ]
    match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    survival_prob = np.ones(NUM_MINHASHES + 1)
    fork_prob = 1 / threshold - 1
    for _ in range(depth):
        child_survival_prob = match_rate * survival_prob
        survival_prob = (1 - fork_prob) * child_survival_prob + fork_prob * (
            1 - (1 - child_survival_prob) ** 2
        )
    num_trees = 1
    while np.dot(binomial_pmf, (1 - survival_prob) ** num_trees) > 1 - recall:
        num_trees += 1
    return num_trees
