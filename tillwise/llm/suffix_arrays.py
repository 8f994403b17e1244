"""NumPy routines for suffix-array deduplication, each operating on one bounded-size shard."""

import numpy as np

from tillwise.llm.batches import sliding_uint64, runs

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of `data`, sorted by their first `depth` bytes and then by offset.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). A suffix's rank
    is its group's position in the array. Each pass sorts only the groups that still have ties, by
    the rank of the suffix following the sorted prefix, which doubles the sorted depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.uint32)
    slots = suffixes = np.arange(size)
    sorted_depth = min(_INITIAL_DEPTH, depth)
    keys = sliding_uint64(data)[:size].byteswap() >> 8 * (8 - sorted_depth)
    keys = keys << 3 | np.minimum(size - suffixes, sorted_depth).view(np.uint64)
    while True:
        keys = np.sort(keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        suffix_array[slots] = suffixes
        group_offsets = runs(keys >> _POSITION_BITS)
        if sorted_depth == depth or len(group_offsets) > len(suffixes):
            return suffix_array
        group_sizes = np.diff(group_offsets)
        ranks = np.repeat(slots[group_offsets[:-1]] + 1, group_sizes).view(np.uint64)
        rank[suffixes] = ranks
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks[unsorted] << _POSITION_BITS | rank[suffixes + step]
        sorted_depth += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `limit`.

    As in Kasai et al. (2001), suffixes are visited in text order, where the LCP decreases by one as
    long as a suffix and its predecessor advance together. Bytes are compared once per such run,
    vectorized across all runs.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffix_array] = np.append(size, suffix_array[:-1])
    in_run = (np.diff(prev_suffix) == 1) & (
        data == np.append(data, data[0])[prev_suffix]
    )[:-1]
    run_ends = np.flatnonzero(np.append(~in_run, True))
    match_ends = run_ends + _count_matching_bytes(
        data, run_ends, prev_suffix[run_ends], limit
    )
    lcp = np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lcp, limit)[suffix_array]


def _count_matching_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = sliding_uint64(data)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    match_lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = active[(diff_bits == 0) & (max_lengths[active] > offset + 8)]
    return np.minimum(match_lengths, max_lengths)


def compute_merge_order(strings: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return the permutation that merges concatenated sorted runs of fixed-width `strings`.

    Adjacent runs are merged pairwise, using binary search to insert the right run into the left.
    Prefixing each string with its pair index lets a single search handle all pairs.
    """
    order = np.arange(len(strings))
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    tagged = np.empty(len(strings), [("pair", ">u4"), ("string", strings.dtype)])
    keys = tagged.view(f"S{tagged.itemsize}")
    while run_ids.any():
        is_right = (run_ids & 1).astype(bool)
        run_ids = run_ids >> 1
        tagged["pair"], tagged["string"] = run_ids, strings[order]
        insertion_points = np.searchsorted(keys[~is_right], keys[is_right], "right")
        order = np.insert(order[~is_right], insertion_points, order[is_right])
    return order
