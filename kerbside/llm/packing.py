"""Pack tokenised documents into training windows of a fixed length with little padding.

Documents are tokenised where they lie; only piece lengths and checksums are
shuffled. Each task then packs its pieces by best-fit decreasing: longest piece
first, each into the open window it fills most tightly.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens per training window.
WINDOW = 4096

#: Id that ends every document.
END_ID = 2

#: Pieces a task packs together; further pieces start a new round, so memory stays bounded.
ROUND_PIECES = 1_000_000

#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 300_000


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words seen before.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are the ids of its space-separated words in a row. All new words of
    a batch are normalised and cut into units (letters, digits, punctuation) as
    the tokenizer's definition says, and merged in one call. A zero byte stands
    for the end of a unit; the vocabulary's ids are in merge order, so they serve
    as merge ranks.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        loaded = json.loads(definition)
        self.unit = regex.compile(loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        suffix, alphabet = loaded["model"]["end_of_word_suffix"], _byte_alphabet()
        special = {token["content"] for token in loaded["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        ranks, ends = {}, []
        for token, number in loaded["model"]["vocab"].items():
            if token not in special:
                last = token.endswith(suffix)
                body = bytes(alphabet[c] for c in (token.removesuffix(suffix) if last else token))
                ranks[body + b"\0" * last] = number
                ends += [number] * last
        self.merge = tiktoken.Encoding("units", pat_str=r"[^\x00 ]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[ends] = True
        self.words: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        plain = [word for word in new if word.isprintable() and word and not self.special.search(word)]
        joined = " ".join(plain)
        normal = joined.lower() if joined.isascii() else self.tokenizer.normalizer.normalize_str(joined)
        marked = self.unit.sub("\\g<0>\0", normal).split(" ")
        if len(marked) != len(plain):  # a word holds a space character other than the plain one
            plain, marked = [], []
        else:
            ids = np.asarray(self.merge.encode_ordinary(" ".join(marked)), "<u4")
            units = np.cumsum([word.count("\0") for word in marked])
            stops = np.concatenate([[0], 4 * (np.flatnonzero(self.ends[ids]) + 1)])[units].tolist()
            coded, start = ids.tobytes(), 0
            for word, stop in zip(plain, stops):
                self.words[word] = coded[start:stop]
                start = stop
        for word in set(new).difference(plain):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self.words[word] = np.asarray(ids, "<u4").tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if len(self.words) > KNOWN_WORDS:
            # Frequent words come early, so the oldest entries are the ones worth keeping.
            self.words = dict(islice(self.words.items(), KNOWN_WORDS // 2))
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = self.words
        new = set().union(*split).difference(words)
        for part in ([word for word in new if word.isascii()], [word for word in new if not word.isascii()]):
            if part:
                self._learn(part)
        return [b"".join(map(words.__getitem__, own)) for own in split]


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts and cut each document into full windows and one remainder.

    Takes ``doc_id`` and ``text`` (null: empty), ignores other columns. Returns one
    row per piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens (ids of the document with its end id) and, if asked for, ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches):
        encode = _word_encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, ids = [], []
                for doc, coded in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                    coded += end
                    for start in range(0, len(coded), 4 * window):
                        piece = coded[start : start + 4 * window]
                        rows.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(coded) // 4))
                        ids.append(piece if with_ids else None)
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                if with_ids:
                    columns.append(pa.array(ids, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    schema = ", ".join(f"{name} long" for name in names) + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree over the capacities.

    A tree node holds whether any window below it is open, so the tightest window
    with room for a piece is found in one walk up and one walk down.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _mark(self, capacity: int, value: bool) -> None:
        node = capacity + self.leaves
        self.any[node] = value
        while node > 1:
            node >>= 1
            either = self.any[2 * node] or self.any[2 * node + 1]
            if self.any[node] == either:
                break
            self.any[node] = either

    def put(self, sequence: int, capacity: int) -> None:
        if capacity:
            self.open[capacity].append(sequence)
            if len(self.open[capacity]) == 1:
                self._mark(capacity, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open window with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            self._mark(capacity, False)
        return sequence, capacity


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of every piece, and how many windows are used."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        found = windows.take(length)
        if found is None:
            found, used = (used, window), used + 1
        sequence[at], offset[at] = found[0], window - found[1]
        windows.put(found[0], found[1] - length)
    return sequence, offset, used


def place_pieces(pieces: DataFrame, window: int = WINDOW, round_pieces: int = ROUND_PIECES) -> DataFrame:
    """Add sequence_id and offset: where each piece lies in the training windows.

    Pieces are dealt over tasks by document, so a repeated or resumed task places
    them in the same windows. Sequence ids are unique over all tasks.
    """

    def run(batches):
        used = TaskContext.get().partitionId() << 36
        held, rows = [], 0

        def placed():
            nonlocal used
            table = pa.Table.from_batches(held)
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            sequence, offset, count = best_fit(table.column("length").to_numpy(), window)
            table = table.append_column("sequence_id", pa.array(sequence + used))
            table = table.append_column("offset", pa.array(offset))
            used += count
            return table.to_batches(max_chunksize=10_000)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= round_pieces:
                yield from placed()
                held, rows = [], 0
        if rows:
            yield from placed()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition("doc_id").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Where every token of every document lies in windows of ``window`` tokens.

    One row per piece, as ``token_pieces`` and ``place_pieces`` describe. An empty
    or null text is one piece holding only the end id; an empty table gives no rows.
    """
    return place_pieces(token_pieces(docs, tokenizer_path, window, end_id), window)


def window_tokens(pieces: DataFrame) -> DataFrame:
    """The token ids of each window, from placed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(parts, lambda part: part["ids"]), ""))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))
