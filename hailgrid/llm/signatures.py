"""Prefix signatures for set similarity: single rare tokens, and combinations of frequent ones.

With all tokens in one order, rarest first, two similar sets must share a token near their fronts. A
frequent token there would pair up masses of sets. So frequent tokens are hashed into lanes, and
only a combination of ``k`` tokens of one lane is a signature. A set that shares no signature of a
lane with ``n`` tokens lacks ``n - k + 1`` of them. The prefix is extended until these shortfalls
add up to more than a similar set can lack, so similar sets always share a signature (Wang et al.,
"Local Similarity Search for Unstructured Text", 2016).
"""

from dataclasses import dataclass

import numpy as np

from hailgrid.llm.arrays import concat_ranges
from hailgrid.llm.words import mix_hash

# About this many tokens of a prefix share a lane, which keeps combinations few.
_TOKENS_PER_LANE = 2


@dataclass(frozen=True)
class PrefixScheme:
    """Signatures for a Jaccard similarity of at least ``percent`` hundredths.

    Tokens in at most ``class_limits[0]`` sets are signatures alone, those in at most
    ``class_limits[1]`` in pairs, and so on. The limits decide the work done, never the result.
    """

    percent: int
    class_limits: tuple[int, ...] = (64, 4096)

    def least_overlap(self, size):
        """The tokens that a set of this size shares with any set similar to it."""
        return -(-size * self.percent // 100)

    def are_similar(self, overlap, size, other_size):
        """The exact test, for numbers, arrays and columns alike."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, overlap, size):
        """The size beyond which no set is similar, if at most ``overlap`` tokens can be shared."""
        return overlap * (100 + self.percent) / self.percent - size

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> np.ndarray:
        """The signatures of a set of ``size`` tokens, given those that other sets hold too.

        Two sets must use the same lanes, and longer sets need more. The number is set by the power
        of two below the larger size, so a set signs for every power that a partner could have.
        """
        order = np.lexsort((tokens, frequencies))
        tokens = tokens[order]
        arities = np.searchsorted(self.class_limits, frequencies[order]) + 1
        # The set's other tokens come first in the order, and every partner lacks them.
        shortfall = len(tokens) - self.least_overlap(size) + 1
        if arities[shortfall - 1] == 1:
            return tokens[:shortfall]
        levels = range(size.bit_length(), (100 * size // self.percent).bit_length() + 1)
        found = [
            (
                _hash_prefix_combinations(tokens, arities, lanes, shortfall)
                if lanes
                else tokens[:shortfall]
            )
            for lanes in {self._lane_count(1 << level - 1) for level in levels}
        ]
        return np.unique(np.concatenate(found))

    def _lane_count(self, larger_size: int) -> int:
        """Lanes per class; none if the smaller set could be too short for its prefix."""
        smaller_size = self.least_overlap(larger_size)
        idle_per_lane = sum(range(len(self.class_limits) + 1))
        affordable = (self.least_overlap(smaller_size) - 1) // idle_per_lane
        return min((larger_size - smaller_size) // _TOKENS_PER_LANE + 1, affordable)


def _hash_prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, lane_count: int, shortfall: int
) -> np.ndarray:
    """Extend the prefix to the given shortfall, and hash the combinations in each of its lanes."""
    lanes = arities * lane_count + (tokens % np.uint64(lane_count)).astype(np.int64)
    by_lane = np.argsort(lanes, kind="stable")
    earlier = np.empty(len(tokens), np.int64)
    earlier[by_lane] = concat_ranges(0, np.bincount(lanes))
    last = np.flatnonzero(earlier + 1 >= arities)[shortfall - 1]
    prefix = by_lane[by_lane <= last]
    tokens = tokens[prefix]
    arities = arities[prefix]
    earlier = earlier[prefix]

    found = []
    hashes, tips = tokens, np.arange(len(tokens))
    for arity in range(1, arities.max() + 1):
        complete = arities[tips] == arity
        found.append(hashes[complete])
        choices = np.where(complete, 0, earlier[tips])
        tips = concat_ranges(tips - choices, choices)
        hashes = mix_hash(np.repeat(hashes, choices), tokens[tips])
    return np.concatenate(found)
