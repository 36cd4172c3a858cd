"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read each stretch of a text forwards and backwards. At every
byte, both states together give a probability for each language; a document's
probabilities are the mean over all its bytes. The network is small enough to be
trained in numpy, by backpropagation through time, in well under a minute.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the state in each direction.
STATE = 8

#: Bytes the network reads in one stretch.
STRETCH = 64

#: Documents to learn from, at most; which ones depends on their ids alone.
SAMPLE = 4_000

#: Stretches taken in one step: what bounds a task's memory.
LANES = 4096

@dataclass(frozen=True)
class LanguageModel:
    """Weights by name, and the languages that the outputs stand for."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]


def _start(rng: np.random.Generator, outputs: int) -> dict[str, np.ndarray]:
    draw = lambda *shape, scale: (scale * rng.standard_normal(shape)).astype(np.float32)
    weights = {"out_f": draw(STATE, outputs, scale=0.3), "out_b": draw(STATE, outputs, scale=0.3), "bias": draw(outputs, scale=0)}
    for way in "fb":
        for gate in "zrn":
            weights[f"in_{gate}{way}"] = draw(256, STATE, scale=0.3)
            weights[f"state_{gate}{way}"] = draw(STATE, STATE, scale=0.3)
    return weights


def _states(w: dict[str, np.ndarray], way: str, data: np.ndarray, record: list | None = None) -> np.ndarray:
    """States of one direction after each byte; ``data`` has a row per byte and a column per stretch."""
    state = np.zeros((data.shape[1], STATE), np.float32)
    states = np.empty((*data.shape, STATE), np.float32)
    in_z, in_r, in_n = (w[f"in_{gate}{way}"] for gate in "zrn")
    own_z, own_r, own_n = (w[f"state_{gate}{way}"] for gate in "zrn")
    for t in range(len(data)) if way == "f" else reversed(range(len(data))):
        given = data[t]
        # The gates' logistic function is written through tanh.
        z = np.tanh(in_z.take(given, axis=0) + state @ own_z)
        z += 1
        z *= 0.5
        r = np.tanh(in_r.take(given, axis=0) + state @ own_r)
        r += 1
        r *= 0.5
        inner = state @ own_n
        n = r * inner
        n += in_n.take(given, axis=0)
        np.tanh(n, out=n)
        if record is not None:
            record.append((t, state, z, r, inner, n))
        state = state - n
        state *= z
        state += n
        states[t] = state
    return states


def _probabilities(w: dict[str, np.ndarray], forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    scores = forward.reshape(-1, STATE) @ w["out_f"]
    scores += backward.reshape(-1, STATE) @ w["out_b"]
    scores += w["bias"]
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[1], 1), np.float32)
    return scores.reshape(*forward.shape[:2], -1)


def _gradients(w: dict[str, np.ndarray], data: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes."""
    records = {"f": [], "b": []}
    states = {way: _states(w, way, data, records[way]) for way in "fb"}
    error = _probabilities(w, states["f"], states["b"])
    error[:, np.arange(data.shape[1]), target] -= 1
    error /= data.size
    flat = error.reshape(-1, error.shape[2])
    grads = {name: np.zeros_like(value) for name, value in w.items()}
    grads["bias"] += flat.sum(0)
    for way in "fb":
        grads[f"out_{way}"] += states[way].reshape(-1, STATE).T @ flat
        from_output = error @ w[f"out_{way}"].T
        later = np.zeros((data.shape[1], STATE), np.float32)
        for t, state, z, r, inner, n in reversed(records[way]):
            total = from_output[t] + later
            d_n = total * (1 - z) * (1 - n * n)
            d_r = d_n * inner * r * (1 - r) * 2
            d_z = total * (state - n) * z * (1 - z) * 2
            later = total * z
            for gate, grad, onward in (("n", d_n, d_n * r), ("r", d_r, d_r), ("z", d_z, d_z)):
                np.add.at(grads[f"in_{gate}{way}"], data[t], grad)
                grads[f"state_{gate}{way}"] += state.T @ onward
                later += onward @ w[f"state_{gate}{way}"].T
    return grads


def train(stretches: np.ndarray, target: np.ndarray, languages: tuple[str, ...], steps: int = 300, batch: int = 256) -> LanguageModel:
    """Fit the network by Adam on stretches of bytes (a row each) with the number of their language."""
    rng = np.random.Generator(np.random.PCG64(7))
    w = _start(rng, len(languages))
    first = {name: np.zeros_like(value) for name, value in w.items()}
    second = {name: np.zeros_like(value) for name, value in w.items()}
    for step in range(1, steps + 1) if len(target) else ():
        chosen = rng.integers(0, len(target), batch)
        grads = _gradients(w, np.ascontiguousarray(stretches[chosen].T), target[chosen])
        rate = 0.02 * (1 - 0.9 * step / steps)
        for name, grad in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * grad
            second[name] = 0.99 * second[name] + 0.01 * grad * grad
            w[name] = w[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(languages, w)


def fit_languages(docs: DataFrame, lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn the languages of the given documents: those with a text and a non-null ``lang``.

    From at most ``sample`` documents, up to eight stretches each, spread over the text.
    """
    known = docs.where(F.col("text").isNotNull() & F.col(lang).isNotNull()).select("doc_id", F.col(lang).alias("lang"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches):
        for batch in batches:
            rows = []
            for text, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                data = text.encode()
                last = max(0, len(data) - STRETCH)
                rows += [(data[at : at + STRETCH].ljust(STRETCH), name) for at in sorted({last * k // 7 for k in range(8)})]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["data", "lang"])

    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").drop("doc_id")
    rows = texts.mapInArrow(run, "data binary, lang string").toArrow()
    names = rows.column("lang").to_pylist()
    languages = tuple(sorted(set(names)))
    stretches = np.frombuffer(b"".join(rows.column("data").to_pylist()), np.uint8).reshape(-1, STRETCH)
    order = np.lexsort([*stretches.T, [languages.index(name) for name in names]])  # as rows come in any order
    return train(stretches[order], np.asarray([languages.index(name) for name in names], np.int64)[order], languages)


def _document_scores(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over all bytes of each non-empty text."""
    counts = np.asarray([-(-len(text) // STRETCH) for text in texts])
    data = b"".join(text.ljust(count * STRETCH) for text, count in zip(texts, counts.tolist()))
    stretches = np.frombuffer(data, np.uint8).reshape(-1, STRETCH)
    used = np.full(len(stretches), STRETCH)
    used[np.cumsum(counts) - 1] -= counts * STRETCH - [len(text) for text in texts]
    sums = np.empty((len(stretches), len(model.languages)), np.float64)
    for at in range(0, len(stretches), LANES):
        part = np.ascontiguousarray(stretches[at : at + LANES].T).astype(np.intp)
        found = _probabilities(model.weights, _states(model.weights, "f", part), _states(model.weights, "b", part))
        for lane in np.flatnonzero(used[at : at + LANES] < STRETCH):
            found[used[at + lane] :, lane] = 0
        sums[at : at + LANES] = found.sum(0)
    return np.add.reduceat(sums, np.cumsum(counts) - counts) / [[len(text)] for text in texts]


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score, the mean probability of that language over the whole text.

    ``und`` with a score of 0 if the text is null or has no letters, or the model knows no
    language. Columns other than doc_id and text are ignored.
    """

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts = batch.column(1).to_pylist()
                read = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))] if model.languages else []
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
                if read:
                    found = _document_scores(model, [texts[k].encode() for k in read])
                    for k, best in zip(read, found.argmax(1)):
                        names[k] = model.languages[best]
                    scores[read] = np.minimum(found.max(1), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, by the checksum of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1
