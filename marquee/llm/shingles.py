"""Sets of hashed word shingles, text after text."""

from __future__ import annotations

import numpy as np

from marquee.llm.texts import gram_hashes, mix, word_hashes, words


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, ascending, and where each text's begin.

    Words are runs without white space, with A-Z as a-z. A text with fewer than
    ``n`` words has its whole word sequence as one shingle; without words it has none.
    """
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    grams = gram_hashes(hashes, n)
    inside = text_of[: len(grams)] == text_of[n - 1 :] if len(grams) else np.zeros(0, bool)
    found, owner = grams[inside], text_of[: len(grams)][inside]
    few = np.flatnonzero((counts > 0) & (counts < n))
    if len(few):
        at = first[:-1][few]
        whole = hashes[at] + np.uint64(n)
        for k in range(1, n - 1):
            longer = counts[few] > k
            whole[longer] = mix(whole[longer]) + hashes[at[longer] + k]
        found, owner = np.concatenate([found, mix(whole)]), np.concatenate([owner, few])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
