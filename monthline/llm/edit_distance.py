"""Edit distance threshold check using a banded bit-parallel Levenshtein algorithm."""

from bisect import bisect_left

from monthline.functions.workers import shipped


@shipped
def within_edits(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only the central 2 * max_edits + 1 diagonals of the distance matrix are needed. Each column of
    that band is stored as bit vectors of its positive and negative vertical deltas, and the band
    shifts down one row per character.
    See Hyyro, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]

    band_mask = (2 << 2 * max_edits) - 1
    bottom_row_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << (max_edits + len(left) - len(right))
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Per character of ``left``: the column where it last entered the band, and its row mask there.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(right)):
        if next_char := left[column + max_edits : column + max_edits + 1]:
            last_column, row_mask = char_masks.get(next_char, (column, 0))
            char_masks[next_char] = (
                column,
                row_mask >> (column - last_column) | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, row_mask = char_masks.get(right[column], (column, 0))
        match_mask = row_mask >> (column - last_column)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(lengths, True, key=lambda n: left[:n] != right[:n])
