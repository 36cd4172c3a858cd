"""Tokens equal the tokenizer's own, every token lies in one window, and little is padded."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kerbside.llm import packing

TEXTS = [
    None, "", " ", "Hello, World! It's 12345 o'clock.", "línea ñandú ß\u00a0hard\u2003space \U0001f600", "<|endoftext|> </w> a\0b x<|endoftext|>Y",
    "tab\tand\r\nline", "word " * 9_000, "x" * 5_000, "Hello, World! It's 12345 o'clock.", "e\u0301 combining \u200b zero",
]


def test_pieces_hold_exactly_the_tokenizers_ids(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs, packing.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    expected = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text in enumerate(TEXTS)}
    reached, windows = defaultdict(int), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (reached[piece.doc_id], len(ids))
        own = np.asarray(ids[piece.start : piece.start + piece.length], "<u4")
        assert piece.length == len(own) and piece.ids_crc32 == zlib.crc32(own.tobytes())
        reached[piece.doc_id] += piece.length
        windows[piece.sequence_id].append((piece.offset, piece.length))
    assert reached == {i: len(ids) for i, ids in expected.items()}
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW


def test_each_piece_goes_to_the_tightest_open_window():
    lengths = np.random.Generator(np.random.PCG64(1)).integers(1, 101, 500)
    sequence, offset, used = packing.best_fit(lengths, 100)
    room = []
    for at in np.argsort(-lengths, kind="stable"):
        fitting = [left for left in room if left >= lengths[at]]
        if not fitting:
            room.append(100)
            fitting = [100]
        assert 100 - offset[at] == min(fitting)
        room[room.index(min(fitting))] -= lengths[at]
    assert used == len(room) == sequence.max() + 1


def test_window_tokens_join_the_pieces(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, "and more")], "doc_id long, text string")
    pieces = packing.place_pieces(packing.token_pieces(docs, packing.tokenizer_file(), with_ids=True).coalesce(1))
    rows = packing.window_tokens(pieces).collect()
    assert sum(row.length for row in rows) == sum(len(row.ids) // 4 for row in rows) == pieces.groupBy().sum("length").first()[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, packing.tokenizer_file()).collect() == []
