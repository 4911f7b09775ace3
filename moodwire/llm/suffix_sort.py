"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task.

Multikey quicksort separates most suffixes within their first few bytes. Groups that are still tied at the shallow
depth have long common prefixes, which quicksort would compare repeatedly; a blind trie sorts each such group with
a single full comparison per suffix.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from moodwire.llm.arrays import run_boundaries

SHALLOW_DEPTH = 28

# A quicksort key is a 64-bit integer: seven bytes of the suffix, followed by the number of valid bytes.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * size)) for size in range(_KEY_BYTES + 1)],
    dtype=np.uint64,
)
PADDING = 8


def uint64_view(text: bytes, byte_order: str) -> np.ndarray:
    """Return a view whose element ``i`` is the uint64 starting at byte offset ``i``."""
    return np.ndarray(len(text) - 7, dtype=f"{byte_order}u8", buffer=text, strides=(1,))


def suffix_ranks(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes ``text[start:end]``, ordered by bucket, then lexicographically.

    A rank is the number of suffixes that sort strictly earlier, so equal suffixes have the same rank. Each bucket
    must be contiguous, and ``text`` must extend ``PADDING`` bytes past the last end offset.
    """
    boundaries = run_boundaries(buckets)
    ranks = np.repeat(boundaries[:-1], np.diff(boundaries))
    tied = _multikey_quicksort(text, starts, ends, ranks, shallow_depth)
    tails = [
        text[start:end]
        for start, end in zip(
            (starts[tied] + shallow_depth).tolist(), ends[tied].tolist()
        )
    ]
    local_ranks: list[int] = []
    for group_start, group_end in pairwise(run_boundaries(ranks[tied]).tolist()):
        local_ranks += blind_trie_ranks(tails[group_start:group_end])
    ranks[tied] += np.array(local_ranks, dtype=np.int64)
    return ranks


def _multikey_quicksort(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    shallow_depth: int,
) -> np.ndarray:
    """Refine ``ranks`` in place down to the shallow depth and return the indices of tied suffixes, group by group.

    Each pass does a three-way partition of every active group. Only the equal partition advances to its next key.
    """
    windows = uint64_view(text, ">")
    cursors = starts.astype(np.int64)
    rng = np.random.default_rng(0)

    def get_sort_keys(suffixes: np.ndarray) -> np.ndarray:
        sizes = np.minimum(ends[suffixes] - cursors[suffixes], _KEY_BYTES)
        return windows[cursors[suffixes]] & _KEY_MASKS[sizes] | sizes.astype(np.uint64)

    active = np.arange(len(starts))
    keys, tied = get_sort_keys(active), [active[:0]]
    while len(active):
        boundaries = run_boundaries(ranks[active])
        group_starts, sizes = boundaries[:-1], np.diff(boundaries)
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        below, equal, above = masks = keys < pivots, keys == pivots, keys > pivots
        n_below, n_equal, n_above = (
            np.repeat(np.add.reduceat(mask, group_starts, dtype=np.int32), sizes)
            for mask in masks
        )
        ranks[active] += ~below * n_below + above * n_equal

        middle = active[equal & (n_equal > 1) & (keys.astype(np.uint8) == _KEY_BYTES)]
        cursors[middle] += _KEY_BYTES
        is_deep = cursors[middle] - starts[middle] >= shallow_depth
        tied.append(middle[is_deep])
        middle = middle[~is_deep]
        below = below & (n_below > 1)
        above = above & (n_above > 1)
        active = np.concatenate([active[below], middle, active[above]])
        keys = np.concatenate([keys[below], get_sort_keys(middle), keys[above]])
    return np.concatenate(tied)


def blind_trie_ranks(strings: list[bytes]) -> list[int]:
    """Return the number of smaller strings for each string in a non-empty list.

    A leaf is a list of the indices of equal strings. An internal node is a ``(depth, children)`` pair, with children
    keyed by the byte at that depth. The trie is blind because the bytes between internal nodes are not stored.
    """
    trie: dict = {None: [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], trie[None]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        if string == strings[node[0]]:
            node.append(index)
        else:
            _insert_leaf(trie, string, index, nearest=strings[node[0]])

    ranks = [0] * len(strings)
    n_smaller = 0
    stack = [trie[None]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            for index in node:
                ranks[index] = n_smaller
            n_smaller += len(node)
    return ranks


def _insert_leaf(trie: dict, string: bytes, index: int, nearest: bytes) -> None:
    """Insert a leaf at the depth where ``string`` diverges from ``nearest``, the string found by blind descent."""
    min_length = min(len(string), len(nearest))
    split_depth = (
        min_length
        - (
            (
                int.from_bytes(string[:min_length])
                ^ int.from_bytes(nearest[:min_length])
            ).bit_length()
            + 7
        )
        // 8
    )
    siblings, byte = trie, None
    while isinstance(siblings[byte], tuple) and siblings[byte][0] < split_depth:
        depth, siblings = siblings[byte]
        byte = string[depth : depth + 1]
    node = siblings[byte]
    if not (isinstance(node, tuple) and node[0] == split_depth):
        node = siblings[byte] = (
            split_depth,
            {nearest[split_depth : split_depth + 1]: node},
        )
    node[1][string[split_depth : split_depth + 1]] = [index]
