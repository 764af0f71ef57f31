"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes (with one blank before it).  Where tokens of
both end at the same byte, a group ends; inside a group all tokens whose bytes
overlap are linked.  How many documents hold a pair of ids linked tells how
reliable a link is.

Texts are cut into ranges of bytes.  A range yields a fragment: the tokens up to
its first shared end, its closed groups, and the tokens after its last shared
end.  Fragments compose associatively, so those of a long document are made in
different tasks and reduced as a tree.  A tokenizer never joins what comes before
a blank with that blank if it follows a solid character, so a range only needs
the whole words at its edges to find its own tokens.

Defined results: texts that are null or empty, or that the second tokenizer
changes, have no tokens; rows that repeat an id are aligned each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm.byte_bpe import encode
from contrail.llm.id_runs import IdRuns, Merger, Numbered, byte_ranks
from contrail.llm.pre_tokens import WHITE_SPACE
from contrail.llm.storage import small_batches, stored

RANGE = 1 << 16  # characters that one fragment covers
BLOCK = 1 << 21  # characters of short texts that are aligned together
TOGETHER = 1_000  # distinct words that are tokenised as one text
FAN = 8  # fragments that one step of the tree composes
AFTER_FIRST, AFTER_SECOND = 1 << 30, 2 << 30  # added to the last id of a group's first and second side
NOT_SOLID = {"", *WHITE_SPACE}
SAFE = re.compile(f"(?<=[^{WHITE_SPACE}]) ")
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # ids and end offsets of the first and second tokenizer

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
RANGES = "row long, doc_id long, number int, window string, skipped long, kept long"
FRAGMENT = ("row long, doc_id long, number int, good boolean, size long, closed boolean, head array<array<long>>, "
            "tail array<array<long>>, groups binary, pairs array<long>, times array<long>, "
            + ", ".join(f"{c} long" for c in COUNTS))
# each document's distinct links are given by their places in its block's ``pairs``
BLOCKS = ("pairs array<long>, holders array<int>, doc_ids array<long>, digests array<string>, distinct array<long>, "
          "slots binary, times binary, " + ", ".join(f"{c} array<long>" for c in COUNTS))


class Spelled(dict):
    """Ids as text with the mark that follows them."""

    def __missing__(self, code: int) -> bytes:
        mark = b"," if code < AFTER_FIRST else b"|" if code < AFTER_SECOND else b";"
        self[code] = text = b"%d%b" % (code & (AFTER_FIRST - 1), mark)
        return text


class Aligner:
    """Tokens of both tokenizers, and what they link."""

    def __init__(self, first: str, second: str):
        self.files, self.spelled = (first, second), Spelled()

    @cached_property
    def first(self) -> Merger:
        ranks = byte_ranks(Tokenizer.from_file(self.files[0]))
        by_id = {i: token for token, i in ranks.items()}
        self.first_sizes = np.array([len(by_id.get(i, b"")) for i in range(max(by_id) + 1)])
        return Merger(ranks)

    @cached_property
    def second(self) -> SentencePieceProcessor:
        model = SentencePieceProcessor(model_file=self.files[1])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                             for p in map(model.id_to_piece, range(model.get_piece_size()))]
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        self.blank = model.piece_to_id("▁")
        return model

    def tokens(self, texts: list[str]) -> Iterator[tuple[bool, Tokens]]:
        """For texts that begin with a blank: whether both tokenizers keep all bytes, and the tokens."""
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        first = encode(texts, IdRuns(self.first))  # words are distinct here, so none is kept for later
        for text, a, b in zip(texts, first, second, strict=True):
            b = b or [self.blank]
            good = b"".join(map(self.second_bytes.__getitem__, b)) == text.encode()
            b = np.array(b, np.int64)
            yield good, (a.astype(np.int64), np.cumsum(self.first_sizes[a]), b, np.cumsum(self.second_sizes[b]))

    def words(self, words: list[str]) -> tuple[np.ndarray, Tokens, np.ndarray]:
        """Each word's place in a row of all (-1 if a tokenizer changes it), the row's tokens, and where words end.

        No token crosses from a word to the next, so many go as one text; not behind white space, though.
        """
        closed = np.array([w[-1:] not in NOT_SOLID for w in words], bool)
        whole = np.flatnonzero(closed)
        parts = [whole[i:i + TOGETHER] for i in range(0, len(whole), TOGETHER)] + list(np.flatnonzero(~closed)[:, None])
        order, found, at = [NOTHING[0]], [NOTHING], 0
        while parts:
            again = []
            texts = ["".join([f" {words[i]}" for i in part]) for part in parts]
            for part, (good, tokens) in zip(parts, self.tokens(texts), strict=True):
                if good:
                    order.append(part)
                    found.append(moved(tokens, at))
                    at += int(tokens[1][-1])
                elif len(part) > 1:
                    again += np.array_split(part, 2)
            parts = again
        row, places = np.concatenate(order), np.full(len(words), -1)
        places[row] = np.arange(len(row))
        return places, together(*found), np.cumsum([len(words[i].encode()) + 1 for i in row.tolist()], dtype=np.int64)

    def groups(self, tokens: Tokens, ends: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, dict]:
        """Closed groups spelled out for each stretch up to one of ``ends``, all links, their ends, and counts."""
        a, a_ends, b, b_ends = tokens
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = np.union1d(a_ends, b_ends)  # each pair of overlapping tokens ends together just once
        pairs = a[np.searchsorted(a_ends, links)] << 32 | b[np.searchsorted(b_ends, links)]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + AFTER_FIRST * np.isin(a_ends, shared)
        codes[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + AFTER_SECOND * np.isin(b_ends, shared)
        # the last of a group's tokens ends where the group does
        upto = {name: np.searchsorted(found, ends, "right")
                for name, found in zip(COUNTS, (a_ends, b_ends, shared, links), strict=True)}
        cuts = np.concatenate(([0], upto["n_a"] + upto["n_b"]))
        words = list(map(self.spelled.__getitem__, codes.tolist()))
        texts = [b"".join(words[i:j]) for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        return texts, pairs, links, {name: np.diff(found, prepend=0) for name, found in upto.items()}

    def fragment(self, window: str, skipped: int, kept: int) -> dict:
        """What the tokens that end in a range of bytes of the window come to."""
        (good, (a, a_ends, b, b_ends)), = self.tokens([window])
        own_a, own_b = (e > skipped for e in (a_ends, b_ends))
        own_a, own_b = own_a & (a_ends <= kept), own_b & (b_ends <= kept)
        tokens = a[own_a], a_ends[own_a] - skipped, b[own_b], b_ends[own_b] - skipped
        shared = np.intersect1d(tokens[1], tokens[3], assume_unique=True)
        start = {"good": good, "size": kept - skipped, "closed": bool(len(shared) and good), "groups": b""}
        if not start["closed"]:
            return start | self.summed([], []) | {"head": tokens, "tail": NOTHING} | dict.fromkeys(COUNTS, 0)
        first, last = shared[0], shared[-1]
        head, middle, tail = between(tokens, 0, first), between(tokens, first, last), between(tokens, last, kept)
        return start | {"head": head, "tail": tail} | self.closed(middle)

    def closed(self, tokens: Tokens) -> dict:
        """Groups of tokens that begin and end together."""
        if not len(tokens[1]):
            return {"groups": b"", **self.summed([], []), **dict.fromkeys(COUNTS, 0)}
        (text,), pairs, _, counts = self.groups(tokens, tokens[1][-1:])
        return {"groups": text, **self.summed([pairs], [np.ones(len(pairs), np.int64)]),
                **{name: int(found[0]) for name, found in counts.items()}}

    def summed(self, pairs: list[np.ndarray], times: list[np.ndarray]) -> dict:
        distinct, places = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_inverse=True)
        weights = np.concatenate([np.empty(0, np.int64), *times])
        return {"pairs": distinct, "times": np.bincount(places, weights, len(distinct)).astype(np.int64)}

    def joined(self, parts: list[dict]) -> dict:
        return {"groups": b"".join(p["groups"] for p in parts),
                **self.summed([p["pairs"] for p in parts], [p["times"] for p in parts]),
                **{name: sum(p[name] for p in parts) for name in COUNTS}}

    def composed(self, left: dict, right: dict) -> dict:
        """The fragment of two neighbouring ranges; composing is associative."""
        head, tail = moved(right["head"], left["size"]), moved(right["tail"], left["size"])
        whole = {"good": left["good"] and right["good"], "size": left["size"] + right["size"],
                 "closed": left["closed"] or right["closed"]}
        if not left["closed"]:
            return right | whole | {"head": together(left["head"], head), "tail": tail}
        if not right["closed"]:
            return left | whole | {"tail": together(left["tail"], head)}
        between_both = self.closed(together(left["tail"], head))
        return whole | self.joined([left, between_both, right]) | {"head": left["head"], "tail": tail}


NOTHING: Tokens = (np.empty(0, np.int64),) * 4


def between(tokens: Tokens, after: int, upto: int) -> Tokens:
    a, a_ends, b, b_ends = tokens
    own_a, own_b = (a_ends > after) & (a_ends <= upto), (b_ends > after) & (b_ends <= upto)
    return a[own_a], a_ends[own_a], b[own_b], b_ends[own_b]


def moved(tokens: Tokens, by: int) -> Tokens:
    a, a_ends, b, b_ends = tokens
    return a, a_ends + by, b, b_ends + by


def together(*parts: Tokens) -> Tokens:
    return tuple(np.concatenate(columns).astype(np.int64) for columns in zip(*parts, strict=True))


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def safe_before(text: str, at: int) -> int:
    """The last place up to ``at`` that no token of either tokenizer crosses."""
    while at > 0 and not SAFE.match(text, at):
        at = max(0, text.rfind(" ", 0, at))
    return at


def ranges(text: str, span: int) -> Iterator[tuple[str, int, int]]:
    """(window, skipped, kept): whole words around each range, and the range's bytes in them."""
    text, at, begin = f" {text}", 0, 0
    while at < len(text):
        upto = min(at + span, len(text))
        found = SAFE.search(text, upto)
        end = found.start() if found and upto < len(text) else len(text)
        before = end if end == upto else safe_before(text, upto)
        if end - before > span:  # one endless word stays whole
            upto = before = end
        yield text[begin:end], len(text[begin:at].encode()), len(text[begin:upto].encode())
        at, begin = upto, before


def as_block(doc_id: int | None, whole: dict) -> pd.DataFrame:
    """The block of one long document."""
    pairs = whole["pairs"]
    row = {"pairs": pairs, "holders": np.ones(len(pairs), np.int32), "doc_ids": [doc_id], "digests": [digest(whole["groups"])],
           "distinct": [len(pairs)], "slots": np.arange(len(pairs), dtype=np.int32).tobytes(),
           "times": whole["times"].astype(np.int32).tobytes()}
    return pd.DataFrame([row | {name: [int(whole[name])] for name in COUNTS}])


def digest(groups: bytes) -> str:
    return hashlib.sha256(groups.removesuffix(b";")).hexdigest() if groups else ""


def aligned_texts(doc_ids: list, texts: list[str], tool: Aligner) -> pd.DataFrame:
    """The block of many short texts: each distinct word is aligned once, and a text joins its words' groups."""
    numbers = Numbered()
    words = [np.fromiter(map(numbers.__getitem__, SAFE.split(t) if t else ()), np.int64) for t in texts]
    places, tokens, ends = tool.words(list(numbers))
    groups, pairs, links, counts = tool.groups(tokens, ends)
    distinct, slots = np.unique(pairs, return_inverse=True)
    upto = np.searchsorted(links, ends, "right")

    kept = [places[own] if (places[own] >= 0).all() else NOTHING[0] for own in words]
    sizes = np.array(list(map(len, kept)), np.int64)
    every, owner = np.concatenate([NOTHING[0], *kept]), np.repeat(np.arange(len(kept)), sizes)
    many = counts["n_links"][every]
    first = np.repeat((upto - counts["n_links"])[every] - (np.cumsum(many) - many), many)
    keys, times = np.unique(np.repeat(owner, many) * len(distinct) + slots[first + np.arange(len(first))], return_counts=True)
    of, slot = np.divmod(keys, max(1, len(distinct)))
    used, slot = np.unique(slot, return_inverse=True)
    row = {"pairs": distinct[used], "holders": np.bincount(slot, minlength=len(used)).astype(np.int32), "doc_ids": doc_ids,
           "digests": [digest(b"".join(map(groups.__getitem__, own.tolist()))) for own in kept],
           "distinct": np.bincount(of, minlength=len(kept)), "slots": slot.astype(np.int32).tobytes(),
           "times": times.astype(np.int32).tobytes()}
    return pd.DataFrame([row | {name: np.bincount(owner, counts[name][every], len(kept)).astype(np.int64) for name in COUNTS}])


def alignments(docs: DataFrame, first: str, second: str, span: int) -> DataFrame:
    """Blocks of aligned documents."""

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc) else int(doc))
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK:
                    yield aligned_texts(doc_ids, texts, aligner(first, second))
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield aligned_texts(doc_ids, texts, aligner(first, second))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc, text in zip(batch["row"], batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                for number, (window, skipped, kept) in enumerate(ranges(text, span)):
                    yield pd.DataFrame({"row": [row], "doc_id": pd.array([doc], "Int64"), "number": [number],
                                        "window": [window], "skipped": [skipped], "kept": [kept]})

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield as_rows(r.row, r.doc_id, r.number, aligner(first, second).fragment(r.window, r.skipped, r.kept))

    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("number").to_dict("records")
        whole = reduce(aligner(first, second).composed, ordered)
        return as_rows(ordered[0]["row"], ordered[0]["doc_id"], ordered[0]["number"] // FAN, whole)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(first, second)
        for batch in batches:
            for r in batch.to_dict("records"):
                doc = None if pd.isna(r["doc_id"]) else int(r["doc_id"])
                if r["good"]:  # both tokenizers start and end together, so nothing stays open
                    whole = tool.joined([tool.closed(together(r["head"], NOTHING)), r])
                else:
                    whole = tool.joined([])
                yield as_block(doc, whole)

    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    length = F.coalesce(F.length("text"), F.lit(0))
    windows = stored(rows.where(length > span).withColumn("row", F.monotonically_increasing_id())
                     .mapInPandas(cut, RANGES), "long-texts")
    parts = windows.repartition("row", "number").mapInPandas(fragments, FRAGMENT)
    left = (windows.agg(F.max("number")).first()[0] or 0) + 1
    while left > 1:
        parts = parts.groupBy("row", F.floor(F.col("number") / FAN)).applyInPandas(compose, FRAGMENT)
        left = -(-left // FAN)
    return rows.where(length <= span).mapInPandas(short, BLOCKS).unionByName(parts.mapInPandas(finish, BLOCKS))


def as_rows(row: int, doc_id: int | None, number: int, fragment: dict) -> pd.DataFrame:
    found = fragment | {"row": row, "number": number, "head": list(fragment["head"]), "tail": list(fragment["tail"])}
    return pd.DataFrame([found]).assign(doc_id=pd.array([None if pd.isna(doc_id) else int(doc_id)], "Int64"))


def align(docs: DataFrame, first: str, second: str, span: int = RANGE) -> DataFrame:
    """Per document its tokens, groups and links, and how common its links are in all documents.

    ``first`` is a byte-level tokenizer file, ``second`` a model that keeps blanks.  A link's count is the
    number of documents that hold its pair of ids linked; ``n_best`` counts the links that are their first
    id's most common one, ``count_sum`` adds all counts up.  Texts of more than ``span`` characters are
    aligned by several tasks.
    """

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                count, best = np.zeros(len(row["known"]), np.int64), np.zeros(len(row["known"]), np.int64)
                for k in row["known"]:
                    count[k["slot"]], best[k["slot"]] = k["count"], k["best"]
                slots, times = (np.frombuffer(row[c], np.int32) for c in ("slots", "times"))
                sums = [np.concatenate(([0], np.cumsum(values[slots] * times)))[
                    np.concatenate(([0], np.cumsum(row["distinct"]))).astype(int)] for values in (best, count)]
                yield pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), **{c: row[c] for c in COUNTS},
                                    "n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1]),
                                    "groups_sha256": row["digests"]})

    blocks = stored(alignments(docs, first, second, span), "alignments").withColumn("block", F.monotonically_increasing_id())
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("slot", "p")) \
        .select("block", "slot", F.col("p.pairs").alias("pair"), "p.holders")
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as the second tokenizer has ids at most
    judged = counts.withColumn("best", (F.col("count") == F.max("count").over(of_first)).cast("int"))
    known = held.join(judged, "pair").groupBy("block").agg(F.collect_list(F.struct("slot", "count", "best")).alias("known"))
    none = F.array().cast("array<struct<slot:int,count:bigint,best:int>>")
    rows = blocks.drop("pairs", "holders").join(known, "block", "left").withColumn("known", F.coalesce("known", none))
    return rows.mapInPandas(totals, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                            + ", n_best long, count_sum long, groups_sha256 string")
