"""Byte-level BPE: encode whole texts to token ids and decode ids back to their bytes.

Ids travel as binary columns of little-endian unsigned 32-bit integers, a
quarter of the size of an integer array per row and ready to be written or
hashed as they are.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts beyond this many characters go to the encoder in parts.
PART_CHARS = 100_000

# No match of the split pattern runs from a visible character into white space,
# so a text may be cut there without changing any token.
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a text into parts of about ``size`` characters at boundaries no token crosses."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        parts.append(text[start : cut.start()])
        start = cut.start()
    parts.append(text[start:])
    return parts


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _map_column(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    """Replace column ``source`` by a binary column ``target``; other columns pass through."""
    kept = [f for f in df.schema.fields if f.name != source]
    at, others = df.columns.index(source), [i for i, c in enumerate(df.columns) if c != source]

    def run(batches):
        for batch in batches:
            out = pa.array([convert(v) for v in batch.column(at).to_pylist()], pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in others), out.cast(pa.binary())], [*(f.name for f in kept), target]
            )

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(target, T.BinaryType())]))


def encode_texts(
    df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace the text column by the binary column ``ids`` of its token ids.

    Null and empty texts have no tokens (an empty value). Strings that look like
    special tokens are ordinary text. Other columns pass through unchanged.
    """
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def convert(value: str | None) -> bytes:
        encode = _encoder(ranks.value, pattern).encode_ordinary
        return b"".join(np.asarray(encode(part), "<u4").tobytes() for part in text_parts(value or ""))

    return _map_column(df, text, ids, convert)


def decode_ids(
    df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace the ``ids`` column by the raw bytes its tokens stand for.

    Bytes, not text: a cut inside a character still decodes exactly. Null ids decode to an empty value.
    """
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def convert(value: bytes | None) -> bytes:
        return _encoder(ranks.value, pattern).decode_bytes(np.frombuffer(value or b"", "<u4").tolist())

    return _map_column(df, ids, decoded, convert)
