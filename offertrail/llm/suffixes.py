"""Build the suffix array and permuted longest common prefix (PLCP) array of one shard.

Uses SA-IS (Nong, Zhang and Chan, 2009) and irreducible PLCP values (Kärkkäinen, Manzini
and Puglisi, 2009). A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise.
An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type suffix.
"""

import numpy as np

from offertrail.llm import arrays

_EMPTY = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data``, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) values are computed by comparison, eight bytes at a time.
    """
    size = len(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    pending = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessor])

    windows = arrays.sliding_uint64(data)
    match_ends = np.zeros(size, np.int32)
    pos, pred_pos = pending, predecessor[pending]
    while len(pending):
        diff_bits = windows[pos] ^ windows[pred_pos]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(pos, pred_pos))
        match_ends[pending] = pos + matched_bytes
        is_full_match = matched_bytes == 8
        pending = pending[is_full_match]
        pos = pos[is_full_match] + 8
        pred_pos = pred_pos[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    partially_sorted = _induced_sort(
        text,
        is_s_type,
        bucket_sizes,
        lms_positions[_sort_by_symbol(text[lms_positions])[1]],
    )
    lms_by_substring = partially_sorted[is_lms[partially_sorted]]
    reduced_text = _name_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32)[lms_by_substring] - 1
    )
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(reduced_text)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols is classified by the next symbol."""
    starts, lengths = arrays.find_runs(arrays.changes(text))
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced text, in which each LMS substring is replaced by its dense rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = arrays.changes(lengths)
    pending, depth = np.flatnonzero(~is_new), 0
    while len(pending):
        differs = text[starts[pending] + depth] != text[starts[pending - 1] + depth]
        is_new[pending[differs]] = True
        depth += 1
        pending = pending[~differs & (lengths[pending] > depth)]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Place the sorted LMS suffixes at their bucket ends, then induce the order of all suffixes."""
    bucket_ends = np.cumsum(bucket_sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    is_s_slot = np.repeat(
        np.tile([False, True], len(bucket_sizes)),
        np.column_stack([bucket_sizes - s_counts, s_counts]).ravel(),
    )
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first pass skips.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY))
    lms_counts = np.bincount(text[sorted_lms], minlength=len(bucket_sizes))
    suffix_array[arrays.concat_ranges(bucket_ends - lms_counts, lms_counts)] = (
        sorted_lms
    )

    _induce_pass(
        suffix_array, bucket_ends - bucket_sizes, np.where(is_s_type, _EMPTY, text)
    )
    suffix_array[is_s_slot] = _EMPTY
    suffix_array[0] = len(text) - 1
    _induce_pass(
        suffix_array[::-1], len(text) - bucket_ends, np.where(is_s_type, text, _EMPTY)
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, buckets: np.ndarray
) -> None:
    """Scan the suffix array, appending each entry's preceding suffix to its bucket, if it has one.

    All entries up to the next empty slot are final, so they are processed in one vectorized step.
    """
    prev_buckets = np.roll(buckets, 1)
    prev_buckets[0] = _EMPTY
    cursor, lookahead = 0, 64
    while cursor < len(suffix_array):
        block = suffix_array[cursor : cursor + lookahead]
        first_empty = block.argmin()
        if block[first_empty] == _EMPTY:
            block = block[:first_empty]
        cursor = cursor + len(block)
        lookahead = 2 * len(block) + lookahead // 2 + 64

        bucket_ids = prev_buckets[block]
        sources = (bucket_ids != _EMPTY).nonzero()[0]
        bucket_ids, order = _sort_by_symbol(bucket_ids[sources])
        indices = np.arange(len(bucket_ids))
        targets = (
            bucket_heads[bucket_ids]
            + indices
            - np.maximum.accumulate(indices * arrays.changes(bucket_ids))
        )
        suffix_array[targets] = block[sources[order]] - 1
        bucket_heads[bucket_ids] = targets + 1


def _sort_by_symbol(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the symbols in ascending order and return them with their original indices."""
    sort_keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    sort_keys.sort()
    return sort_keys >> 32, sort_keys & 0xFFFFFFFF
