"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino. Iteration ``j`` inserts one symbol per string: the one
preceding its suffix of length ``j``. The BWT and the longest common prefix (LCP) array are stored on disk. Each
iteration scans the previous iteration's files once, rewrites them with the new symbols merged in, and computes the
insertion positions for the next iteration in the same pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from clickcast.llm.arrays import lengths_to_offsets

END = 0
MAX_STRING_LENGTH = 254

_SYMBOLS_PER_BLOCK = 1 << 17
_UNBOUNDED = np.uint8(255)


class _Insertions(NamedTuple):
    """Insertion ranks for each string's next suffix, and the resulting LCP updates."""

    ranks: np.ndarray
    strings: np.ndarray
    changed_ranks: np.ndarray
    changed_prefixes: np.ndarray


def build_bwt(
    symbols: np.ndarray,
    lengths: np.ndarray,
    scratch_uri: str,
    block_size: int = _SYMBOLS_PER_BLOCK,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array for strings of 16-bit symbols greater than ``END``.

    Empty suffixes sort first, in input order. Temporary files are written to a new subdirectory of ``scratch_uri``,
    which is deleted afterwards.
    """
    if lengths.max(initial=0) > MAX_STRING_LENGTH:
        raise ValueError(f"strings may have at most {MAX_STRING_LENGTH} symbols")
    fs, parent_dir = FileSystem.from_uri(scratch_uri)
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        src_path, dst_path = f"{temp_dir}/even", f"{temp_dir}/odd"
        for extension in ("bwt", "lcp"):
            fs.open_output_stream(f"{src_path}.{extension}").close()
        string_ids = np.arange(len(lengths))
        ends = np.cumsum(lengths)
        pending = _Insertions(
            string_ids, string_ids, string_ids, np.zeros(len(lengths), np.uint8)
        )
        symbol_counts, size, column = (
            np.zeros(int(symbols.max(initial=END)) + 1, np.int64),
            0,
            0,
        )
        while len(pending.strings):
            is_active = lengths[pending.strings] > column
            new_symbols = np.full(len(is_active), END, np.uint16)
            new_symbols[is_active] = symbols[
                ends[pending.strings[is_active]] - column - 1
            ]
            symbol_counts += np.bincount(new_symbols, minlength=len(symbol_counts))
            symbol_counts[END] = len(lengths)
            size, column = size + len(new_symbols), column + 1
            pending = _next_insertions(
                _merge_insertions(
                    fs, src_path, dst_path, size, block_size, pending, new_symbols
                ),
                symbol_counts,
            )
            src_path, dst_path = dst_path, src_path
        with (
            fs.open_input_stream(f"{src_path}.bwt") as bwt_in,
            fs.open_input_stream(f"{src_path}.lcp") as lcp_in,
        ):
            return np.frombuffer(bwt_in.read(), np.uint16), np.frombuffer(
                lcp_in.read(), np.uint8
            )
    finally:
        fs.delete_dir(temp_dir)


def longest_repeats(
    bwt: np.ndarray, lcp: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position of the strings.

    Each position's suffix array rank is recovered by following the LF mapping backwards from the end of its string.
    """
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    max_adjacent_lcp = np.maximum(lcp, np.append(lcp[1:], np.uint8(0)))
    repeat_lengths = np.zeros(lengths.sum(), np.uint8)
    ranks = np.arange(len(lengths))
    positions = np.cumsum(lengths)
    remaining = lengths
    while len(ranks):
        is_active = remaining > 0
        ranks = lf_mapping[ranks[is_active]]
        positions = positions[is_active] - 1
        remaining = remaining[is_active] - 1
        repeat_lengths[positions] = max_adjacent_lcp[ranks]
    return repeat_lengths


def _merge_insertions(
    fs: FileSystem,
    src_path: str,
    dst_path: str,
    size: int,
    block_size: int,
    pending: _Insertions,
    new_symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge new symbols into the files, yielding each written block with its insertion positions and string ids."""
    with (
        fs.open_input_stream(f"{src_path}.bwt") as bwt_in,
        fs.open_input_stream(f"{src_path}.lcp") as lcp_in,
        fs.open_output_stream(f"{dst_path}.bwt") as bwt_out,
        fs.open_output_stream(f"{dst_path}.lcp") as lcp_out,
    ):
        for start in range(0, size, block_size):
            stop = min(start + block_size, size)
            insert_slice = slice(*np.searchsorted(pending.ranks, [start, stop]))
            update_slice = slice(*np.searchsorted(pending.changed_ranks, [start, stop]))
            insert_positions = pending.ranks[insert_slice] - start
            is_existing = np.ones(stop - start, bool)
            is_existing[insert_positions] = False
            bwt, lcp = np.empty(len(is_existing), np.uint16), np.empty(
                len(is_existing), np.uint8
            )
            bwt[is_existing] = np.frombuffer(
                bwt_in.read(2 * (len(is_existing) - len(insert_positions))), np.uint16
            )
            lcp[is_existing] = np.frombuffer(
                lcp_in.read(len(is_existing) - len(insert_positions)), np.uint8
            )
            bwt[insert_positions] = new_symbols[insert_slice]
            lcp[pending.changed_ranks[update_slice] - start] = pending.changed_prefixes[
                update_slice
            ]
            bwt_out.write(bwt)
            lcp_out.write(lcp)
            yield bwt, lcp, insert_positions, pending.strings[insert_slice]


def _next_insertions(
    blocks: Iterator[tuple[np.ndarray, ...]], symbol_counts: np.ndarray
) -> _Insertions:
    """Extend each string's latest suffix by its preceding symbol, in a single pass over the BWT.

    By the LF mapping, the n-th occurrence of a symbol corresponds to the n-th suffix starting with it. The LCP of two
    adjacent such suffixes is one plus the minimum LCP between the two occurrences.
    """
    next_rank = lengths_to_offsets(symbol_counts)[:-1]
    min_lcp_since_last = np.full(len(symbol_counts), -1, np.int16)
    block_results = []
    for bwt, lcp, insert_positions, string_ids in blocks:
        order = np.argsort(bwt, kind="stable")
        block_counts = np.bincount(bwt, minlength=len(symbol_counts))
        symbol_offsets = lengths_to_offsets(block_counts)
        present_symbols = np.flatnonzero(block_counts)
        string_id_at = np.full(len(bwt), -1, np.int32)
        string_id_at[insert_positions] = string_ids
        is_new = (string_id_at >= 0).take(order)
        # Inserting a suffix changes its own LCP and that of its successor, which may come first in a later block.
        needs_update = is_new.copy()
        needs_update[1:] |= is_new[:-1]
        needs_update[symbol_offsets[present_symbols]] = True
        needs_update[: block_counts[END]] = False

        sorted_positions = np.flatnonzero(needs_update)
        positions = order[sorted_positions]
        symbols = bwt[positions]
        local_ranks = sorted_positions - symbol_offsets[symbols]
        prefix_min = np.minimum.accumulate(lcp)
        min_lcp = np.minimum(prefix_min[positions], min_lcp_since_last[symbols])
        has_prev = local_ranks > 0
        min_lcp[has_prev] = _range_minima(
            lcp, order[sorted_positions[has_prev] - 1] + 1, positions[has_prev] + 1
        )
        ranks = next_rank[symbols] + local_ranks
        is_extended = is_new[sorted_positions]
        block_results.append(
            (
                ranks[is_extended],
                string_id_at[positions[is_extended]],
                ranks,
                (min_lcp + 1).astype(np.uint8),
            )
        )

        suffix_min = np.append(np.minimum.accumulate(lcp[::-1])[::-1], _UNBOUNDED)
        np.minimum(min_lcp_since_last, prefix_min[-1], out=min_lcp_since_last)
        min_lcp_since_last[present_symbols] = suffix_min[
            order[symbol_offsets[present_symbols + 1] - 1] + 1
        ]
        next_rank += block_counts
    ranks, string_ids, changed_ranks, changed_lcp = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    insert_order = np.argsort(ranks, kind="stable")
    update_order = np.argsort(changed_ranks, kind="stable")
    return _Insertions(
        ranks[insert_order],
        string_ids[insert_order],
        changed_ranks[update_order],
        changed_lcp[update_order],
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are sorted because ``reduceat`` also scans the gaps between them."""
    order = np.argsort(stops)
    bounds = np.column_stack([starts[order], stops[order]]).ravel()
    minima = np.empty(len(order), values.dtype)
    minima[order] = np.minimum.reduceat(np.append(values, _UNBOUNDED), bounds)[::2]
    return minima
