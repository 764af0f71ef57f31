"""A bounded table of token-id runs, filled in bulk with the pieces of text that are new."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

PIECES_KEPT = 500_000  # about 100 MB in a worker; beyond that the newer half goes, as frequent pieces come early
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, and each piece's start and length among them


def keep_older_half(table: dict) -> None:
    older = list(islice(table.items(), len(table) // 2))
    table.clear()
    table.update(older)


class Numbered(dict):
    """Numbers pieces in the order in which they are first met."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class IdRuns(dict):
    """Maps pieces to numbers of stored runs; ``runs_of`` makes those of new pieces."""

    def __init__(self, runs_of: Callable[[list[str]], Runs]):
        super().__init__()
        self.runs_of, self.new = runs_of, []
        self.flat, self.starts, self.lengths = array("I"), array("q"), array("q")

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = slot = len(self)
        return slot

    def joined(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row (unsigned 32-bit), and where each piece's ids end."""
        slots = np.fromiter(map(self.__getitem__, pieces), np.int64)
        if self.new:
            ids, starts, lengths = self.runs_of(self.new)
            self.starts.frombytes((starts + len(self.flat)).astype(np.int64).tobytes())
            self.lengths.frombytes(lengths.astype(np.int64).tobytes())
            self.flat.frombytes(ids.astype(np.uint32).tobytes())
            self.new = []
        lengths = np.frombuffer(self.lengths, np.int64)[slots]
        ends = np.cumsum(lengths)
        skipped = np.frombuffer(self.starts, np.int64)[slots] - (ends - lengths)
        flat = np.frombuffer(self.flat, np.uint32) if self.flat else np.empty(0, np.uint32)
        ids = flat[np.repeat(skipped, lengths) + np.arange(len(slots) and ends[-1])]
        del flat  # a view would keep the table from growing
        if len(self) > PIECES_KEPT:
            keep_older_half(self)
            kept = len(self)
            del self.starts[kept:], self.lengths[kept:]
            del self.flat[int((np.frombuffer(self.starts, np.int64) + np.frombuffer(self.lengths, np.int64)).max()):]
        return ids, ends


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The id of each byte string in a byte-level tokenizer file; a zero byte stands for a word's end.

    Merging the pair with the smallest id gives the file's own result, as its
    merges are numbered in the order in which they apply.
    """
    spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    byte_of: dict[str, int] = {}  # of the printable letter that stands for it
    for point in (*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)):
        byte_of.update(zip(spelled(chr(point))[0][0], chr(point).encode(), strict=True))
    end, ranks = tokenizer.model.end_of_word_suffix or "", {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        word = token.removesuffix(end)
        if set(word) <= byte_of.keys():
            ranks[bytes(map(byte_of.get, word)) + b"\0" * (word != token)] = number
    return ranks


class Merger:
    """Token ids of many pieces at once, each merged on its own."""

    def __init__(self, ranks: dict[bytes, int], word_ends: bool = False):
        self.word_ends = word_ends
        pattern = r"[^\x00]+\x00" if word_ends else r"[^\x00]+|\x00"
        self.encoding = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(max(ranks.values()) + 1, bool)  # ids that end a piece
        self.last[[i for token, i in ranks.items() if token.endswith(b"\0") and (word_ends or token == b"\0")]] = True

    def __call__(self, pieces: list[str]) -> Runs:
        """Pieces may not be empty, nor hold a zero character where words have ends."""
        joined = "\0".join(pieces)
        if not self.word_ends and joined.count("\0") >= len(pieces):
            runs = [self.whole.encode_ordinary(p) for p in pieces]
            lengths = np.array(list(map(len, runs)), np.int64)
            return np.array([i for r in runs for i in r], np.int64), np.cumsum(lengths) - lengths, lengths
        ids = np.array(self.encoding.encode_ordinary(joined + "\0" if pieces else ""), np.int64)
        ends = np.flatnonzero(self.last[ids]) + 1
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return ids, starts, ends - starts - (not self.word_ends)
