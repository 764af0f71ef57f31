"""Byte-level BPE encoding and decoding of whole texts from a rank file.

Texts are split into pre-tokens by array scans; each distinct pre-token's pairs
are merged once in a worker and looked up afterwards.  Decoding copies the
tokens' bytes to offsets summed from their lengths.

Defined results: null texts are empty and have no ids; ids that the rank file
lacks make decoding fail.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.llm.id_runs import IdRuns, Merger
from contrail.llm.pre_tokens import pre_tokens


@lru_cache(maxsize=1)
def ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def merged_pieces(path: str) -> IdRuns:
    return IdRuns(Merger(ranks(path)))


@lru_cache(maxsize=1)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, with each token's start and length."""
    by_id = {i: token for token, i in ranks(path).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(texts: Iterable[str | None], table: IdRuns) -> list[np.ndarray]:
    """All ids of each text by a table of pre-tokens, as unsigned 32-bit numbers."""
    texts = [t or "" for t in texts]
    parts: list[list[np.ndarray]] = [[np.empty(0, np.uint32)] for _ in texts]
    for numbers, pieces, bounds in pre_tokens(texts):
        ids, ends = table.joined(pieces)
        cuts = np.concatenate(([0], ends))[bounds].tolist()
        for number, start, end in zip(numbers, cuts, cuts[1:], strict=False):
            parts[number].append(ids[start:end])
    return [np.concatenate(p) for p in parts]


def decode(ids: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for, and the offset at which each token begins."""
    flat, starts, lengths = token_bytes(path)
    sizes = lengths[ids]
    if not sizes.all():
        raise ValueError("an id has no token")
    offsets = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts[ids] - offsets, sizes) + np.arange(sizes.sum())], offsets


def round_trip(text: Column, path: str) -> Column:
    """Struct of a text column's ids and of what they decode to, in one pass through Python."""

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = encode(texts, merged_pieces(path))
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids],
                                "decoded": [decode(i, path)[0].tobytes() for i in ids]})

    return F.pandas_udf(both, "ids binary, decoded binary")(text)
