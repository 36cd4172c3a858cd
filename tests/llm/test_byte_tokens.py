"""Encoding in parts equals encoding whole texts, and decoding gives the bytes back."""

import base64

import numpy as np
import tiktoken

from kerbside.llm import byte_tokens

TEXTS = [None, "", "it's  a   test\n\n  x ", "ñ\U0001f600\u00a0 \u2003é" * 50, "word  two\n three 44 " * 12_000, "a" * 3_000, "<|endoftext|>"]


def test_ids_and_bytes_round_trip(spark):
    path = byte_tokens.rank_file()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in file}
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, decoded_by string")
    coded = byte_tokens.encode_texts(docs, path)
    for row in coded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(TEXTS[row.doc_id] or "")
    for row in byte_tokens.decode_ids(coded, path).collect():
        assert bytes(row.decoded) == (TEXTS[row.doc_id] or "").encode() and row.decoded_by == "x"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.encode_texts(docs, byte_tokens.rank_file()).collect() == []
