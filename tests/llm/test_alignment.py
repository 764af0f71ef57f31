"""Aligned tokens against a walk over all pairs of tokens of both libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm import alignment

PARTS = ["The", " wind", " ", "  ", "\n", "\n ", "é", " naïve", "東京", "!!", ", ", "🙂", "<s>", "<|endoftext|>", "ab" * 9, "1234"]


def tokens(text, first, second):
    """(id, begin, end) of both tokenizers' tokens, or none."""
    a = [(i, bytes(map(BYTES.index, first.id_to_token(i))))
         for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in x) != f" {text}".encode() for x in (a, b)):
        return [], []
    placed = []
    for found in (a, b):
        at, row = 0, []
        for i, token in found:
            row.append((i, at, at + len(token)))
            at += len(token)
        placed.append(row)
    return placed


def printable_bytes():
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


BYTES = printable_bytes()


def expected(texts, first, second):
    both = [tokens(t or "", first, second) for t in texts]
    links = [Counter((x, y) for x, s, e in a for y, u, v in b if s < v and u < e) for a, b in both]
    counts = Counter(pair for found in links for pair in found)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for (a, b), found in zip(both, links, strict=True):
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)]
                  for start, end in zip([0, *shared], shared)]
        text = ";".join("|".join(g) for g in groups)
        yield (len(a), len(b), len(shared), found.total(), sum(n for p, n in found.items() if counts[p] == best[p[0]]),
               sum(n * counts[p] for p, n in found.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("span", [1 << 16, 40])
def test_alignment_matches_all_pairs(documents, tokenizers_dir, span):
    files = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    draw = random.Random(11)
    texts = [None, "", " ", "a", "a ", "a▁b", "x" * 100, *("".join(draw.choices(PARTS, k=draw.randint(1, 60))) for _ in range(150))]
    texts.append("".join(draw.choices(PARTS, k=3000)))
    rows = alignment.align(documents(texts).repartition(3), *files, span=span).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == dict(enumerate(expected(texts, first, second)))


def test_no_documents_give_no_rows(documents, tokenizers_dir):
    files = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    assert alignment.align(documents(["x"]).limit(0), *files).collect() == []
