"""A run-length compressed Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

See Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018, and Bannai, Gagie and I,
"Refining the r-index", 2020. The index size scales with the number of runs, which is small for repetitive strings.

Each string ends with a unique terminator, so matches never span strings. Positions include the terminators.
"""

import numpy as np

from rentspark.llm import arrays

# Enough bits for all 256 byte values plus a terminator.
_SYMBOL_BITS = 9
# Suffixes with a common prefix this long usually keep matching, so later passes see nearly sorted input.
_NEARLY_SORTED_DEPTH = 8


class RunLengthIndex:
    """An r-index over a sequence of strings. The full suffix array is only needed during construction."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        num_strings = len(offsets) - 1
        self.bounds = offsets + np.arange(num_strings + 1)
        text = np.insert(
            data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
        )
        suffix_array = _build_suffix_array(np.maximum(text - num_strings + 1, 0))
        bwt = text[suffix_array - 1]

        self._run_rows = arrays.run_starts(bwt)
        run_lengths = np.diff(self._run_rows, append=len(text))
        _, symbol_order = _sort_with_indices(bwt[self._run_rows].astype(np.uint64))
        # The LF mapping (one step backwards in the text) maps each run to a contiguous range starting at these rows.
        self._target_rows = np.empty(self.runs, np.int64)
        self._target_rows[symbol_order] = arrays.lengths_to_offsets(
            run_lengths[symbol_order]
        )[:-1]

        # After LF mapping, a run's first row follows another run's last row. Their samples give the common prefix.
        first_samples = (suffix_array[self._run_rows] - 1) % len(text)
        last_samples = (suffix_array[self._run_rows + run_lengths - 1] - 1) % len(text)
        self._jump_positions = np.empty(self.runs, np.int64)
        self._jump_positions[symbol_order] = np.roll(last_samples[symbol_order], 1)
        remaining_lengths = (self.bounds[1:] - 1).repeat(
            np.diff(self.bounds)
        ) - np.arange(len(text))
        limits = np.minimum(
            remaining_lengths[first_samples], remaining_lengths[self._jump_positions]
        )
        text_bytes = (text - num_strings).astype(np.uint8)
        self._jump_lengths = _common_prefix_lengths(
            text_bytes, first_samples, self._jump_positions, limits
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._run_rows)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        All strings are traversed backwards through the index together. Within a run, each step extends the current
        match by one symbol. At the first row of a run, the match is reset from the samples.
        """
        size = self.bounds[-1]
        run_by_target_row = np.full(size, -1, np.int32)
        run_by_target_row[self._target_rows] = np.arange(self.runs)
        run_ids = run_by_target_row.take(self._rows())
        breakpoints = np.flatnonzero(run_ids >= 0)
        run_ids = run_ids[breakpoints]
        segment_lengths = np.diff(breakpoints, prepend=-1)
        positions = np.arange(size)
        match_positions = (self._jump_positions[run_ids] - breakpoints).repeat(
            segment_lengths
        ) + positions
        match_lengths = (self._jump_lengths[run_ids] + breakpoints).repeat(
            segment_lengths
        ) - positions
        return match_positions, match_lengths

    def least_labels(self, labels: np.ndarray, length: int) -> np.ndarray:
        """For each position, return the minimum label of all strings containing the `length` symbols starting there.

        Matches of at least `length` link the occurrences of a substring. Pointer jumping resolves each to its root.
        """
        match_positions, match_lengths = self.matching_statistics()
        linked = np.flatnonzero(match_lengths >= length)
        roots = np.arange(len(match_positions))
        active = linked
        roots[linked] = parents = match_positions[linked]
        while len(active):
            grandparents = roots[parents]
            changed = np.flatnonzero(grandparents != parents)
            active = active[changed]
            parents = grandparents[changed]
            roots[active] = parents
        min_labels = labels.repeat(np.diff(self.bounds))
        np.minimum.at(min_labels, roots[linked], min_labels[linked])
        return min_labels[roots]

    def _rows(self) -> np.ndarray:
        """Compute the inverse suffix array by applying the LF mapping to all strings at once, longest first."""
        size = self.bounds[-1]
        lengths = np.diff(self.bounds)
        lf_map = (self._target_rows - self._run_rows).repeat(
            np.diff(self._run_rows, append=size)
        ) + np.arange(size)
        rows = np.argsort(-lengths)
        terminators = self.bounds[rows + 1] - 1
        row_by_position = np.empty(size, np.int64)
        for step, num_active in enumerate(
            (len(lengths) - np.bincount(lengths).cumsum()[:-1]).tolist()
        ):
            row_by_position[terminators[:num_active] - step] = rows = rows[:num_active]
            rows = lf_map.take(rows)
        return row_by_position


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalised prefix doubling. Symbol 0 is a terminator; terminators sort by position.

    Each pass sorts only the suffixes that are still tied, using keys packed from the previous pass's ranks. A rank is
    the first row of its tie group, so resolving one group leaves all other ranks unchanged.
    """
    bits = len(symbols).bit_length()
    depth = (64 - bits) // _SYMBOL_BITS
    keys, suffix_array = _sort_with_indices(_pack_prefixes(symbols, depth))
    # A prefix containing a terminator is unique, and the stable sort already orders it correctly by position.
    is_group_start = _run_start_mask(keys) | (keys & (1 << _SYMBOL_BITS) - 1 == 0)
    rows = np.arange(len(symbols))
    tied = suffix_array
    ranks = np.empty(len(symbols), np.uint32)
    while True:
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(unresolved):
            return suffix_array
        rows = rows.take(unresolved)
        tied = tied.take(unresolved)
        nearly_sorted = depth >= _NEARLY_SORTED_DEPTH
        keys = ranks.take(tied).astype(np.uint64)
        ranks_per_key = max((64 if nearly_sorted else 64 - bits) // bits, 2)
        for i in range(1, ranks_per_key):
            keys <<= bits
            keys |= ranks.take(tied + i * depth, mode="clip")
        keys, order = _sort_with_indices(keys, nearly_sorted)
        suffix_array[rows] = tied = tied.take(order)
        is_group_start = _run_start_mask(keys)
        depth = depth * ranks_per_key


def _pack_prefixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Pack the first `depth` symbols of each suffix into one integer, zero-padded from the first terminator."""
    padded = np.pad(symbols.astype(np.uint16), (0, depth))
    keys, symbol = symbols.astype(np.uint64), symbols
    for offset in range(1, depth):
        symbol = padded[offset : offset + len(symbols)] * (symbol > 0)
        keys <<= _SYMBOL_BITS
        keys |= symbol
    return keys


def _sort_with_indices(
    keys: np.ndarray, nearly_sorted: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned keys and return them with their original indices.

    Packing the indices into the keys, where they fit, is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if nearly_sorted or int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys.take(order), order
    packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    return packed >> index_bits, (packed & (1 << index_bits) - 1).view(np.int64)


def _run_start_mask(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each position pair, capped at its limit. Compares eight bytes at a time."""
    words = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits)
    offset = 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        offset += 8
        active = active[np.flatnonzero((diff_bits == 0) & (limits[active] > offset))]
    return np.minimum(lengths, limits)
