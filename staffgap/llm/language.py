"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards, gives every byte a
probability for each language, and a text's probabilities are the means over
its bytes. Long texts are read in segments, so that many run side by side in a
few array operations and memory doesn't grow with a text's length. Gates and
states use x / (1 + |x|), which needs no exponentials.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNITS = 8

# Bytes read without a break, and segments that run side by side.
SEGMENT = 128
SIDE_BY_SIDE = 1024


class Reader:
    """One direction of the network. All arrays have features first, texts last."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.weights = {
            "byte": rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32),
            "state": rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32),
        }

    def run(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps x units x texts) after each row of ``steps`` (steps x texts).
        ``keep`` receives what :meth:`learn` needs."""
        of_byte, of_state = self.weights["byte"], self.weights["state"]
        state = np.zeros((UNITS, steps.shape[1]), np.float32)
        states = np.empty((len(steps), *state.shape), np.float32)
        for k, row in enumerate(steps):
            entered, before = np.take(of_byte, row, axis=1), of_state @ state
            gates = entered[: 2 * UNITS]
            gates += before[: 2 * UNITS]
            size = np.abs(gates)
            size += 1
            gates /= size
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:UNITS], gates[UNITS:]
            new = entered[2 * UNITS :]
            new += reset * before[2 * UNITS :]
            size = np.abs(new)
            size += 1
            new /= size
            if keep is not None:
                keep.append((state, update, reset, before[2 * UNITS :], new))
            state = np.add(new, update * (state - new), out=states[k])
        return states

    def learn(self, steps: np.ndarray, kept: list, gradient: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights by going back through the steps."""
        of_state = np.zeros_like(self.weights["state"])
        entered, back = np.empty((len(steps), 3 * UNITS, steps.shape[1]), np.float32), 0
        for k in range(len(steps) - 1, -1, -1):
            state, update, reset, before, new = kept[k]
            back = back + gradient[k]
            of_new = back * (1 - update) * (1 - np.abs(new)) ** 2
            of_gates = np.concatenate([back * (state - new), of_new * before])
            of_gates *= 0.5 * (1 - np.abs(2 * np.concatenate([update, reset]) - 1)) ** 2
            own = np.concatenate([of_gates, of_new * reset])
            entered[k] = np.concatenate([of_gates, of_new])
            of_state += own @ state.T
            back = back * update + self.weights["state"].T @ own
        flat, rows = steps.ravel(), entered.transpose(1, 0, 2).reshape(3 * UNITS, -1)
        of_byte = np.stack([np.bincount(flat, row, 256) for row in rows]).astype(np.float32)
        return {"byte": of_byte, "state": of_state}


class LanguageNetwork:
    """Tells the language at each byte of a text."""

    def __init__(self, languages: list[str], seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader(rng), Reader(rng)
        self.weights = {"out": rng.normal(0, 0.3, (len(languages), 2 * UNITS)).astype(np.float32), "bias": np.zeros((len(languages), 1), np.float32)}

    def _label(self, steps: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self.forward.run(steps, keep[0]), self.backward.run(steps[::-1], keep[1])[::-1]], axis=1)
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return states, scores

    def train(self, texts: list[str], labels: list[str], steps: int = 300, batch: int = 256, length: int = 64, rate: float = 0.02, seed: int = 6) -> None:
        """Fit to random passages of the texts, each byte with its text's language.
        Shorter texts are filled up with zeros, which teach nothing."""
        rng = np.random.default_rng(seed)
        raw = [text.encode("utf-8", "replace") for text in texts]
        known = [(np.frombuffer(x, np.uint8), self.languages.index(y)) for x, y in zip(raw, labels, strict=True) if x]
        parts = {"f": self.forward.weights, "b": self.backward.weights, "o": self.weights}
        means = {(p, k): [np.zeros_like(w), np.zeros_like(w)] for p, ws in parts.items() for k, w in ws.items()}
        for step in range(1, steps + 1 if known else 1):
            chosen = [known[k] for k in rng.integers(len(known), size=batch)]
            starts = [rng.integers(max(len(x) - length, 0) + 1) for x, _ in chosen]
            read = np.zeros((length, batch), np.uint8)
            for k, ((x, _), a) in enumerate(zip(chosen, starts)):
                read[: len(x) - a, k] = x[a : a + length]
            filled = np.arange(length)[:, None] < [len(x) for x, _ in chosen]
            kept: tuple[list, list] = ([], [])
            states, wrong = self._label(read, kept)
            wrong[:, [y for _, y in chosen], np.arange(batch)] -= 1
            wrong *= filled[:, None, :] / filled.sum()
            wrong = wrong.astype(np.float32)
            back = self.weights["out"].T @ wrong
            found = {
                "f": self.forward.learn(read, kept[0], back[:, :UNITS]),
                "b": self.backward.learn(read[::-1], kept[1], back[::-1, UNITS:]),
                "o": {"out": np.einsum("tcb,tub->cu", wrong, states), "bias": wrong.sum(axis=(0, 2))[:, None]},
            }
            # Adam: the gradient's running mean over the root of its running square.
            for (part, key), (mean, square) in means.items():
                gradient = found[part][key]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                scaled = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                parts[part][key] -= (rate * (1 - step / (steps + 1)) * scaled).astype(np.float32)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        sizes = np.array(list(map(len, texts)))
        segments = -(-sizes // SEGMENT)
        flat = np.frombuffer(b"".join(text.ljust(n * SEGMENT, b"\0") for text, n in zip(texts, segments.tolist())), np.uint8)
        flat, owner = flat.reshape(-1, SEGMENT), np.repeat(np.arange(len(texts)), segments)
        first = np.cumsum(segments) - segments
        used = np.minimum(SEGMENT, sizes[owner] - (np.arange(len(owner)) - first[owner]) * SEGMENT)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(flat), SIDE_BY_SIDE):
            own = slice(at, at + SIDE_BY_SIDE)
            _, labels = self._label(np.ascontiguousarray(flat[own].T))
            labels *= np.arange(SEGMENT)[:, None, None] < used[own]
            for k, sums in enumerate(labels.sum(axis=0)):
                total[:, k] += np.bincount(owner[own], sums, len(texts))
        return total / np.maximum(sizes, 1)[:, None]


def training_texts(docs: DataFrame, usable: Column, per_language: int, chars: int) -> list[tuple[str, str]]:
    """Passages of up to ``chars`` characters from ``per_language`` documents of each language, with it."""
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    # The smallest hashes are wanted; far more than enough lie below this share of all, so that
    # few rows of a language meet in its task.
    rows = chosen.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_rows"))
    share = F.xxhash64("doc_id") / 2.0**64 + 0.5
    chosen = chosen.join(rows, (F.col("lang") == F.col("_lang")) & (share * F.col("_rows") <= 2 * per_language + 100))
    chosen = chosen.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars, F.lit(1)))
    rows = docs.select("doc_id", "text").join(chosen.select("doc_id", "lang").distinct(), "doc_id")
    rows = rows.where("text is not null").select(F.substr("text", start.cast("int"), F.lit(chars)), "lang")
    return sorted(map(tuple, rows.collect()))


def label_languages(docs: DataFrame, usable: Column, per_language: int = 500, chars: int = 500) -> DataFrame:
    """Language of every whole text of ``docs``, learned from their ``text`` and ``lang``.

    The network is fitted to passages of at most ``chars`` characters from
    ``per_language`` documents of each language, chosen among those for which
    ``usable`` holds; only texts are read to predict. Returns ``doc_id``,
    ``lang_pred`` and ``score``, the language's probability. Null texts, texts without a letter
    and all texts if there is nothing to learn from are ``und`` with score 0.
    """
    known = training_texts(docs, usable, per_language, chars)
    network = LanguageNetwork(sorted({lang for _, lang in known}))
    network.train([text for text, _ in known], [lang for _, lang in known])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, "und"], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(network.languages)), np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows, 1000):
                texts = [x or "" for x in batch.column("text")[at : at + 1000].to_pylist()]
                own = np.array([k for k, x in enumerate(texts) if network.languages and any(map(str.isalpha, x))], int)
                if own.size:
                    found = network.probabilities([texts[k].encode("utf-8", "replace") for k in own])
                    best[at + own], score[at + own] = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, lang_pred string, score double")
