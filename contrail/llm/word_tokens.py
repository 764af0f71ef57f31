"""Token ids of whole texts from a lower-casing word tokenizer file.

Such a tokenizer drops white space and never joins characters across it, so a
text's ids are its words' ids in a row.  Each distinct word is encoded once and
looked up afterwards, which is what makes tokenising a large corpus affordable.

Words below U+0130 have one fixed lower-case and composed form, so they go
through the file's split pattern and merges directly; all others, and words
that may hold a special token, go through the whole tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import regex
from tokenizers import Tokenizer

from contrail.llm.id_runs import IdRuns, Merger, Runs, byte_ranks

UNUSUAL = re.compile("[<\u0130-\U0010ffff]").search  # one may change how its neighbours are read
CHUNK = 1 << 20  # characters of a text in memory as words at a time


@lru_cache(maxsize=1)
def doubled() -> Callable[[str], re.Match | None]:
    """Finds a comma or full stop that is read together with a mark before it.

    Some letters, such as the dotted capital I, end in a mark once they are composed and lower-cased.
    """
    letters = filter(str.isalnum, map(chr, range(0x80, 0x110000)))
    ending = "".join(c for c in letters if not normalize("NFC", c).lower()[-1].isalnum())
    return re.compile(rf"[,.](?<=[\W_{ending}].) ").search


def chunks(text: str) -> Iterator[str]:
    """The text in parts that end at a blank, so that no word is cut."""
    at = 0
    while len(text) - at > CHUNK:
        end = max(text.rfind(" ", at, at + CHUNK), text.rfind("\n", at, at + CHUNK))
        if end < at:
            found = [e for e in (text.find(" ", at + CHUNK), text.find("\n", at + CHUNK)) if e >= 0]
            end = min(found, default=len(text))
        yield text[at:end]
        at = end + 1
    yield text[at:]


class WordTokens:
    """Encodes texts by looking up their words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())
        splits = [s["pattern"]["Regex"] for s in steps["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if len(splits) != 1 or {"type": "Lowercase"} not in steps["normalizer"]["normalizers"]:
            raise ValueError(f"{path} is not a lower-casing word tokenizer")
        self.marks = {t["content"][0] for t in steps["added_tokens"]}
        if not self.marks <= {"<"}:
            raise ValueError(f"{path} has special tokens that do not start with <")
        self.doubled = doubled()
        self.split = regex.compile(splits[0]).findall
        self.merged = Merger(byte_ranks(self.tokenizer), word_ends=True)
        self.words = IdRuns(self.runs_of)

    def runs_of(self, words: list[str]) -> Runs:
        """Ids of new words: plain ones split and merged together, the others by the whole tokenizer."""
        pieces, counts, others = [], np.zeros(len(words), np.int64), {}
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():
                pieces.append(word.lower())
                counts[i] = 1
            elif word and (not word.isascii() and max(word) >= "\u0130" or "\0" in word or not self.marks.isdisjoint(word)):
                others[i] = word
            elif word:
                found = self.split(word.lower())
                pieces += found
                counts[i] = len(found)
        ids, starts, lengths = self.merged(pieces)
        ends = np.append(starts, len(ids))
        last = np.cumsum(counts)
        starts, lengths = ends[last - counts], ends[last] - ends[last - counts]
        runs = [e.ids for e in self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False)]
        if others:
            at, sizes = list(others), np.array(list(map(len, runs)))
            starts[at], lengths[at] = len(ids) + np.cumsum(sizes) - sizes, sizes
            ids = np.concatenate((ids, *runs)).astype(np.int64)
        return ids, starts, lengths

    def encode(self, text: str) -> np.ndarray:
        """All ids of a whole text, as unsigned 32-bit numbers."""
        parts = []
        for part in chunks(text):
            if part.isascii() and "<" not in part or not UNUSUAL(part):
                part = part.lower()
            part = part.replace("\n", " ")
            if not self.doubled(part):  # "word," is read as "word" and ",": fewer distinct words, same ids
                part = part.replace(", ", " , ").replace(". ", " . ")
            parts.append(self.words.joined(part.split(" "))[0])
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table of words in each worker process."""
    return WordTokens(path)


def encoded(batches: Iterable[Iterable[str | None]], path: str, end_id: int) -> Iterator[Iterator[np.ndarray]]:
    """Each text's ids with the end id behind them, batch by batch; null counts as empty.

    Spark keeps idle Python workers, whose words would take memory from the
    stages that follow, so a task's words go when its last batch is done.
    """
    table = word_tokens(path)
    end = np.array([end_id], np.uint32)
    for texts in batches:
        yield (np.concatenate((table.encode(text or ""), end)) for text in texts)
    table.words = IdRuns(table.runs_of)
