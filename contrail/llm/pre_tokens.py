"""Splitting texts into byte-level BPE pre-tokens without a regular expression.

Each character becomes one of seven symbols, read from an array of code-point
classes, and each symbol a transition function of a small automaton.  Composing
these functions is associative, so all prefixes are composed by a blocked scan
over arrays.  The state reached before a character tells whether a pre-token
starts there.  The result equals the usual pattern: contractions, letters,
numbers and other characters with at most one blank before them, and white
space whose last character is left to what follows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, SPACE = range(7)  # SHORT, LONG: an apostrophe before 's or 're
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, AFTER_SPACE, ONE_MORE, TWO_MORE, CLOSED = range(8)
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
ROW = 64
CHUNK = 1 << 20  # characters in memory as arrays at a time


def step(state: int, symbol: int) -> int:
    """The automaton: what kind of pre-token is open after a symbol."""
    if state == TWO_MORE:
        return ONE_MORE
    if state == ONE_MORE:
        return CLOSED
    if symbol in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS
        return ONE_MORE if symbol == SHORT else TWO_MORE
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE}[symbol]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The symbol of every code point; which are letters and numbers is asked of the tokenizer library."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(points)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = symbol
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    table[ord(" ")] = BLANK
    return table


@lru_cache(maxsize=1)
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols compose to: their values, compositions, and each symbol's number.

    Symbols 7 to 13 are the same seven at the start of a text.
    """
    plain = [tuple(step(state, symbol) for state in range(8)) for symbol in range(7)]
    first = [(step(CLOSED, symbol),) * 8 for symbol in range(7)]
    known = list(dict.fromkeys(plain + first))
    for function in known:  # grows while it is read
        for symbol in plain:
            then = tuple(symbol[s] for s in function)
            if then not in known:
                known.append(then)
    number = {f: i for i, f in enumerate(known)}
    after = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    return np.array(known, np.uint8), after, np.array([number[f] for f in plain + first], np.uint16)


def composed(functions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place, by rows and then by row totals."""
    count = len(functions)
    if count <= ROW:
        done = functions.copy()
        for i in range(1, count):
            done[i] = after[done[i - 1], done[i]]
        return done
    rows = -(-count // ROW)
    grid = np.zeros(rows * ROW, np.uint16)
    grid[:count] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, ROW).T)
    for i in range(1, ROW):
        grid[i] = after[grid[i - 1], grid[i]]
    totals = composed(grid[-1], after)
    grid[:, 1:] = after[totals[:-1], grid[:, 1:]]
    return grid.T.ravel()[:count]


def starts_of(text: str, begins: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in joined texts; ``begins`` marks where the texts do."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = classes()[points]
    ahead = np.concatenate((points, np.zeros(2, np.uint32)))
    ends = np.append(begins[1:], len(points))
    quotes = np.flatnonzero(points == ord("'"))
    room = ends[np.searchsorted(begins, quotes, "right") - 1] - quotes
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & (room > 1)
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[short]] = SHORT
    symbols[quotes[pairs & (room > 2)]] = LONG
    values, after, numbers = transitions()
    marked = symbols.copy()
    marked[begins] += 7
    states = values[composed(numbers[marked], after), CLOSED]
    before = np.concatenate(([CLOSED], states[:-1])).astype(np.uint8)
    before[begins] = CLOSED
    white = symbols >= BLANK
    last = np.ones(len(points), bool)  # the last character of a text
    last[:-1] = False
    last[ends - 1] = True
    next_solid = ~last & ~np.concatenate((white[1:], [True]))
    after_white = (before == AFTER_BLANK) | (before == AFTER_SPACE)
    goes_on = (before == IN_LETTERS) & (symbols == LETTER) | (before == IN_NUMBERS) & (symbols == NUMBER) \
        | (before == IN_OTHERS) & (symbols >= OTHER) & (symbols <= LONG)
    solid = (before == CLOSED) | ~(goes_on | (before == AFTER_BLANK))
    inside = (before == ONE_MORE) | (before == TWO_MORE)
    return np.flatnonzero(~inside & np.where(white, ~after_white | next_solid, solid))


def safe_parts(text: str) -> Iterator[str]:
    """The text in parts cut before a blank that follows a solid character."""
    at = 0
    while len(text) - at > CHUNK:
        end = text.find(" ", at + CHUNK)
        while end > 0 and text[end - 1] in WHITE_SPACE:
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:]


def pre_tokens(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str], list[int]]]:
    """Pre-tokens of many texts, about a million characters at a time.

    Yields the numbers of the texts at hand, their pre-tokens in a row, and
    where each text's begin and end among them.  A long text comes in several
    parts.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for part in safe_parts(text):
            held.append((number, part))
            size += len(part)
            if size >= CHUNK:
                yield _split(held)
                held, size = [], 0
    if held:
        yield _split(held)


def _split(parts: list[tuple[int, str]]) -> tuple[list[int], list[str], list[int]]:
    parts = [(number, part) for number, part in parts if part]
    joined = "".join(part for _, part in parts)
    if not joined:
        return [], [], [0]
    lengths = np.array([len(part) for _, part in parts])
    begins = np.cumsum(lengths) - lengths
    starts = starts_of(joined, begins)
    bounds = np.append(np.searchsorted(starts, begins), len(starts)).tolist()
    ends = [*starts[1:].tolist(), len(joined)]
    return [n for n, _ in parts], [joined[a:b] for a, b in zip(starts.tolist(), ends, strict=True)], bounds
