"""Cut texts into the slices that byte-level BPE merges separately, without regular expressions.

The cut is the one of this pattern, where the first fitting alternative wins:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A look at the next one or two code points turns every code point into one of a
few symbols. On symbols the pattern is a small automaton, so each symbol is a
function from states to states. Composing such functions is associative: the
text is scanned in many stretches at once, and then the stretches' compositions
are scanned the same way.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Symbols. WHITE has white space or the end after it; the last white space
# before something else is LAST_SPACE if it is a plain space, else LAST_WHITE.
LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, LAST_SPACE, LAST_WHITE = range(8)
_SYMBOLS = 8  # the same again, from this number on, at the start of a text
# States: what the slice so far is, or how many letters a contraction still takes.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_WHITE, ONE_MORE, TWO_MORE = range(8)
_STATES = 8

_WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the symbol begins a slice."""
    if symbol == LETTER and state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if symbol in (LETTER, NUMBER):
        run = IN_LETTERS if symbol == LETTER else IN_NUMBERS
        return run, state not in (run, AFTER_SPACE)
    if symbol in (OTHER, SHORT, LONG):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return {OTHER: IN_OTHER, SHORT: ONE_MORE, LONG: TWO_MORE}[symbol], True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (AFTER_SPACE if symbol == LAST_SPACE else FRESH), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables: function of a symbol, composition of functions, their values, slice starts."""
    states = range(_STATES)
    own = [tuple(_step(s, c)[0] for s in states) for c in range(_SYMBOLS)]
    own += [(_step(FRESH, c)[0],) * _STATES for c in range(_SYMBOLS)]
    functions = list(dict.fromkeys(own))
    number = {f: k for k, f in enumerate(functions)}
    for f in functions:  # grows until every composition is known
        for g in own:
            h = tuple(g[x] for x in f)
            if h not in number:
                number[h] = len(functions)
                functions.append(h)
    composed = np.array([[number[tuple(g[x] for x in f)] for g in functions] for f in functions], np.uint8)
    begins = np.array([[_step(s, c)[1] for c in range(_SYMBOLS)] + [True] * _SYMBOLS for s in states])
    return np.array([number[f] for f in own], np.uint8), composed, np.array(functions, np.uint8), begins


def _scan(functions: np.ndarray, stretch: int = 64) -> np.ndarray:
    """The state after each function, when they are applied in order from FRESH."""
    _, composed, values, _ = _automaton()
    rows = -(-len(functions) // stretch)
    if rows <= 1:
        state, out = FRESH, np.empty(len(functions), np.uint8)
        for k, f in enumerate(functions.tolist()):
            state = out[k] = values[f, state]
        return out
    padded = np.zeros(rows * stretch, np.uint8)
    padded[: len(functions)] = functions
    upto = np.ascontiguousarray(padded.reshape(rows, stretch).T)
    table, width = composed.ravel(), np.uint16(len(composed))
    for k in range(1, stretch):
        upto[k] = table[upto[k - 1] * width + upto[k]]
    before = np.concatenate([[FRESH], _scan(upto[-1])[:-1]]).astype(np.uint16)
    states = values.ravel()[upto * np.uint16(_STATES) + before]
    return states.T.ravel()[: len(functions)]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    out[list(_WHITE_SPACE)] = WHITE
    return out


def slice_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which slices begin, over UTF-8 texts between ``offsets``."""
    if len(data) == 0:
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    position = np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.searchsorted(position, offsets)
    first = np.unique(bounds[:-1][bounds[:-1] < bounds[1:]])
    last = np.append(first[1:], len(points)) - 1

    symbols = _classes()[points]
    white = symbols == WHITE
    white_next = np.append(white[1:], True)
    white_next[last] = True
    ends_white = white & ~white_next
    symbols[ends_white] = np.where(points[ends_white] == 0x20, LAST_SPACE, LAST_WHITE)
    # Apostrophes are few: look at what follows each of them inside its text.
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        room = last[np.searchsorted(last, quotes)] - quotes
        after = np.append(points, [0, 0])
        one, two = np.where(room > 0, after[quotes + 1], 0), np.where(room > 1, after[quotes + 2], 0)
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    symbols[first] += _SYMBOLS

    function_of, _, _, begins = _automaton()
    before = np.concatenate([[FRESH], _scan(function_of[symbols])[:-1]]).astype(np.uint16)
    return position[begins.ravel()[before * np.uint16(2 * _SYMBOLS) + symbols]]


@cache
def _white_ends() -> np.ndarray:
    """Whether white space can end in two bytes, the first of them counting 256."""
    ends = np.zeros((256, 256), bool)
    for point in _WHITE_SPACE:
        *before, last = chr(point).encode()
        ends[before[-1] if before else slice(None), last] = True
    return ends.ravel()


def spaced_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which texts begin, and in them words with the spaces before them.

    A space after anything but white space begins a slice, and the slices
    before it don't depend on what follows. So every such word has the same
    slices by itself as in its text. A single space at the end of a text stays
    with the word before it.
    """
    spaces = np.flatnonzero(data == 0x20)
    spaces = spaces[spaces > 0]
    begins = np.zeros(len(data) + 1, bool)
    begins[spaces[~_white_ends()[data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]]]] = True
    begins[offsets[1:] - 1] = False
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])
