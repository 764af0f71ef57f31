"""Token counts of whole texts without making their ids.

A text's count is the sum over its distinct pre-tokens of how often each
occurs times how many tokens it has.  The second number is found once for each
distinct pre-token in a worker and looked up afterwards.  The frequencies stay
with their document: moved through a shuffle they would outweigh the corpus.

Defined results: null texts have no bytes and no tokens; a special token's
string inside a text counts as that one token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.id_runs import PIECES_KEPT, Merger, byte_ranks, keep_older_half
from contrail.llm.pre_tokens import pre_tokens
from contrail.llm.storage import small_batches


class PieceSizes(dict):
    """Number of tokens of each pre-token, counted the first time it is met."""

    def __init__(self, path: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.merged = Merger(byte_ranks(tokenizer))
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def counts(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        between = [self.special.split(t or "") for t in texts]
        totals = np.array([len(parts) - 1 for parts in between], np.int64)
        owners = [number for number, parts in enumerate(between) for _ in parts]
        for numbers, pieces, bounds in pre_tokens(part for parts in between for part in parts):
            if new := list(set(pieces) - self.keys()):
                self.update(zip(new, self.merged(new)[2].tolist(), strict=True))
            for number, start, end in zip(numbers, bounds, bounds[1:], strict=False):
                times = Counter(pieces[start:end])
                totals[owners[number]] += sum(map(mul, map(self.__getitem__, times), times.values()))
            if len(self) > PIECES_KEPT:
                keep_older_half(self)
        return totals


@lru_cache(maxsize=1)
def piece_sizes(path: str) -> PieceSizes:
    return PieceSizes(path)


def token_count(text: Column, path: str) -> Column:
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = piece_sizes(path)
        for texts in batches:
            yield pd.Series(sizes.counts(texts), dtype="int64")

    return F.pandas_udf(counts, "long")(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document."""
    small_batches(docs.sparkSession)
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
