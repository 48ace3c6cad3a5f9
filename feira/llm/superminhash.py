"""SuperMinHash signatures and LSH band keys for word shingles.

The method is from Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation" (2017). Each element assigns the ranks 0, 1, 2, ... to the signature slots using its own
permutation, and each slot keeps the minimum rank plus fraction assigned to it. Two sets match in a
slot with probability equal to their Jaccard similarity. Since no element has a low rank in many
slots, the fraction of matching slots has lower variance than with independent hash functions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feira.llm.batches import (
    SPLITMIX_GAMMA,
    Words,
    to_list_array,
    mix,
    lengths_to_offsets,
    find_run_boundaries,
)

FRACTION_BITS = 32
UNSET = np.iinfo(np.uint64).max

# Limits memory use, since every element in a chunk holds its own slot permutation.
ELEMENTS_AT_ONCE = 32_768


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the concatenated hashes of those shingles."""
    words = Words.split(pc.ascii_lower(texts))
    is_start = words.positions <= np.maximum(words.per_text() - width, 0)[words.rows]
    rows = words.rows[is_start]
    hashes = words.window_hashes(width)[0][is_start]
    for text_hashes in np.split(hashes, find_run_boundaries(rows)):
        text_hashes.sort()
    distinct_indices = find_run_boundaries(rows, hashes)[:-1]
    return (
        np.bincount(rows[distinct_indices], minlength=len(texts)),
        hashes[distinct_indices],
    )


def signatures(
    set_sizes: np.ndarray, elements: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one row of ``num_slots`` values per set, each a rank followed by fraction bits."""
    signature_matrix = np.full((len(set_sizes), num_slots), UNSET)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    for start in range(0, len(elements), ELEMENTS_AT_ONCE):
        chunk = slice(start, start + ELEMENTS_AT_ONCE)
        _assign_slot_ranks(signature_matrix, set_indices[chunk], elements[chunk])
    return signature_matrix


def compute_band_keys(signature_matrix: np.ndarray, bands: int) -> pa.ListArray:
    """Return one key per band for each signature, hashed from the band's index and values."""
    keys = np.tile(mix(np.arange(1, bands + 1, dtype=np.uint64)), len(signature_matrix))
    for values in signature_matrix.reshape(len(keys), -1).T:
        keys = mix(keys ^ values)
    return to_list_array(
        keys.view(np.int64), lengths_to_offsets(np.full(len(signature_matrix), bands))
    )


def _assign_slot_ranks(
    signature_matrix: np.ndarray, set_indices: np.ndarray, elements: np.ndarray
) -> None:
    """Update signatures in place with Fisher-Yates steps until no later rank can lower a slot."""
    num_slots = signature_matrix.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        random_bits = mix(elements + rank * SPLITMIX_GAMMA % 2**64)
        fractions = random_bits >> FRACTION_BITS
        swap_bits = random_bits.astype(np.uint32).astype(np.int64)
        swap_indices = offsets + rank + (swap_bits * (num_slots - rank) >> 32)
        target_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signature_matrix.ravel(),
            set_indices * num_slots + target_slots,
            rank << FRACTION_BITS | fractions,
        )

        bounds = find_run_boundaries(set_indices)
        can_improve = (
            signature_matrix[set_indices[bounds[:-1]]].max(axis=1) >> FRACTION_BITS
            > rank
        )
        if not can_improve.any():
            return
        is_active = np.repeat(can_improve, np.diff(bounds))
        set_indices = set_indices[is_active]
        elements = elements[is_active]
        offsets = offsets[is_active]
