"""Token ids against the public tokenizer libraries; packing against its promises."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import tiktoken

from shoplake.llm import byte_bpe, packing
from shoplake.llm.word_tokens import word_tokenizer

LETTERS = ["a", "B", "É", "ß", "'s", "'T", "1", "²", "!", " ", "\x1c", "\x85", "\n", "é", "İ", "中", "<|endoftext|>", " the", "😀", "_", "ª", "LL", "\x00"]


def mixtures(n):
    draw = random.Random(4)
    return ["".join(draw.choices(LETTERS, k=draw.randint(0, 20))) for _ in range(n)]


def test_word_ids_equal_the_library(tokenizers):
    tokenizer = word_tokenizer(os.path.join(tokenizers, "word_bpe_49k.json"))
    for text in mixtures(5000):
        expected = tokenizer._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == expected


def test_byte_ids_equal_the_library_and_decode(tokenizers, documents, odd_texts):
    file = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    tokenizer, texts = byte_bpe.byte_tokenizer(file), [*odd_texts, *mixtures(3000)]
    for row in byte_bpe.encode_texts(documents(texts), ["doc_id"], file).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert tokenizer.decode(row.ids) == text.encode()


def test_plan_leaves_no_gap_and_uses_each_slot_once():
    draw = random.Random(1)
    for _ in range(100):
        size = draw.choice([7, 50])
        counts = {draw.randint(1, size): draw.choice([1, 2, 5, 300]) for _ in range(draw.randint(0, 30))}
        slots, used = packing.plan_slots(counts, size), {}
        for length, count in counts.items():
            rows = slots[slots[:, 0] == length]
            for rank in range(count):
                _, first, each, sequence, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
                used.setdefault(sequence + (rank - first) // each, []).append((offset + (rank - first) % each * length, length))
        for places in used.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= size


def test_every_piece_gets_its_place(tokenizers, documents, odd_texts):
    file, texts = os.path.join(tokenizers, "word_bpe_49k.json"), [*odd_texts, *mixtures(400)]
    rows = packing.pack_texts(documents(texts), "doc_id", file, size=64).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = word_tokenizer(file).encode(text or "") + bytes(4)
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids) // 4, 64))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) for r in own]
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 64
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.05 * total / 64 + 1
    assert packing.pack_texts(documents([]), "doc_id", file).count() == 0
