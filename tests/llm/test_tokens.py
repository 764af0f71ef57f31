"""Token ids, counts, files and packing against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import byte_bpe, packing, token_counts, token_files, word_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'re", "'LL", "s", "ve", "The", " ", " ", "\n", "\t", "12", "²", "!", ", ", ". ", "é", "\xa0", "\x1c", "東",
         "<|endoftext|>", "Σ", "_", "İ", "\0", chr(0x10940), chr(0x1E5F1)]


def texts():
    draw = random.Random(6)
    return [None, "", *("".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(400)), "long word " * 3000]


def test_every_character_matches_the_libraries(tokenizers_dir):
    points = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x30000), *range(0xE0000, 0xE0200))]
    some = ["a" + "".join(points[i:i + 50]) + " x" for i in range(0, len(points), 50)]
    spaced = [f"{c}. {c}, b" for c in points if c.isalpha()][:20_000]
    ranks = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.ranks(ranks), special_tokens={})
    for text, ids in zip(some, byte_bpe.encode(some, byte_bpe.merged_pieces(ranks)), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
    words = f"{tokenizers_dir}/word_bpe_49k.json"
    expected = Tokenizer.from_file(words).encode_batch(some + spaced, add_special_tokens=False)
    for text, ids, wanted in zip(some + spaced, next(word_tokens.encoded([some + spaced], words, 2)), expected, strict=True):
        assert ids.tolist() == [*wanted.ids, 2], text


def test_byte_ids_match_the_library_and_decode(tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.ranks(path), special_tokens={})
    for text, ids in zip(texts(), byte_bpe.encode(texts(), byte_bpe.merged_pieces(path)), strict=True):
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert byte_bpe.decode(ids, path)[0].tobytes().decode() == (text or "")


def test_counts_match_the_library(documents, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents(texts()), path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}


def test_token_files_give_back_what_the_library_encodes(spark, documents, tokenizers_dir, tmp_path):
    path, folder = f"{tokenizers_dir}/word_bpe_49k.json", str(tmp_path / "files")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(documents(texts()).repartition(4), path, folder)
    rows = {r["doc_id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    for i, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[i]["ids"], np.uint32).tolist() == ids
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_blocks_keep_outliers():
    ids = np.arange(1000, dtype=np.uint32) % 7
    ids[::90] = 4_000_000_000
    assert (token_files.unpack_blocks(token_files.pack_blocks(ids), 1000) == ids).all()


def test_packing_fills_sequences(documents, tokenizers_dir):
    packed = packing.pack_documents(documents(texts()), f"{tokenizers_dir}/word_bpe_49k.json", capacity=64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    filled: dict[int, int] = {}
    for row in rows:
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.01 * sum(filled.values()) / 64 + 1
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == len(texts())


def test_crossing_keeps_every_piece_once():
    draw = np.random.default_rng(8)
    lengths = draw.integers(1, 60, 500)
    one, two = (packing.first_solution(lengths, 100, draw.uniform(0.5, 1.5, 500)) for _ in range(2))
    child = packing.crossed(lengths, 100, one, two, draw)
    assert len(child) == 500 and np.bincount(child, lengths).max() <= 100 and np.bincount(child).min() > 0


def test_evolution_needs_fewer_sequences_than_best_fit():
    draw = np.random.default_rng(1)
    first = draw.integers(380, 490, 200)
    second = (draw.random(200) * ((1000 - first) / 2 - 250)).astype(int) + 250
    thirds = np.concatenate([first, second, 1000 - first - second])  # three of them fill a sequence exactly
    for lengths, capacity in ((draw.permutation(thirds), 1000), (draw.integers(200, 1000, 2000), 2048)):
        start = packing.first_solution(lengths, capacity, np.ones(len(lengths)))
        evolved = packing.evolve(lengths, capacity, [], 5)
        assert len(evolved) == len(lengths) and np.bincount(evolved, lengths).max() <= capacity
        assert np.bincount(evolved).min() > 0 and evolved.max() < start.max()


def test_packed_pieces_are_cut_from_the_ids_of_the_library(documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = {}
    for doc, text in enumerate(texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start:start + 64]
            expected[doc, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.pack_documents(documents(texts()), path, capacity=64).collect()
    assert len(rows) == len(expected)
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
