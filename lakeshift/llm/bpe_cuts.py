"""Find the boundaries in a text that no token of a byte-level BPE vocabulary can span.

Boundary masks have one entry before each byte and one after the last byte.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from lakeshift.llm.arrays import MARK, OTHER, SPACE, classify_bytes

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def forced_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask over all 65,536 byte pairs, marking those that do not occur in any token."""
    is_forced = np.ones(1 << 16, bool)
    is_forced[
        list({left << 8 | right for token in tokens for left, right in pairwise(token)})
    ] = False
    return is_forced


def find_forced_boundaries(data: np.ndarray, is_forced: np.ndarray) -> np.ndarray:
    """Return a mask with a boundary between the two bytes of each forced pair.

    Merging across such a pair would produce a token containing it, and no such token exists. Each side can
    therefore be encoded independently without changing the result.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_forced[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return is_boundary


def find_added_token_spans(
    data: np.ndarray, offsets: np.ndarray, tokens: Iterable[bytes]
) -> list[tuple[int, int]]:
    """Return the byte spans of added tokens in the texts, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    if not pattern.pattern:
        return []
    buffer = data.tobytes()
    return [
        match.span()
        for start, stop in pairwise(offsets)
        for match in pattern.finditer(buffer, start, stop)
    ]


def find_pretoken_boundaries(
    data: np.ndarray, segment_bounds: np.ndarray
) -> np.ndarray:
    r"""Return a mask of ``segment_bounds`` plus the byte-level pre-tokenizer's boundaries within each segment.

    Equivalent to matching ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    classes = classify_bytes(data)
    classes[classes == MARK] = OTHER
    is_boundary = segment_bounds.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_spaces = np.flatnonzero(
        (classes == SPACE) & is_boundary[1:] & ~segment_bounds[1:]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~segment_bounds[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary
