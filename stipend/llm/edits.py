"""Levenshtein edit distance using the bit-parallel algorithm of Myers (1999)."""

from os.path import commonprefix


def edit_distance(left: str, right: str) -> int:
    """Return the character-level Levenshtein distance between two strings."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    # Encode one column of the distance matrix as bit vectors of its +1 and -1 vertical deltas.
    vert_pos = full_mask = (1 << len(left)) - 1
    vert_neg = 0
    for char in right:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ((diag_zero | vert_pos) ^ full_mask)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ((diag_zero | horiz_pos) ^ full_mask)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Check that the edit distance is at most `max_distance`, skipping common prefix and suffix."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        max(len(left), len(right)) <= max_distance
        or edit_distance(left, right) <= max_distance
    )
