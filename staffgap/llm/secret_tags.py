"""Secrets in texts: fixed patterns, and a conditional random field beside them.

The patterns find well-known forms. The field tags tokens as the beginning or
inside of a secret or as outside, from their shape, the words beside them and
what kind of text holds them, and so finds secrets of other forms. It learns
from texts in which the patterns have marked secrets. Words of plain letters are always
outside; that cuts a text into short runs of other tokens, for each of which
the best tags are found on their own without changing the text's best tags.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forms of secrets, in the order in which spans with one start are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

# A token that could be part of a secret: characters of keys with a digit, with capitals
# after small letters, or after a sign that gives a value.
TOKEN = re.compile(
    r"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*|(?=[A-Za-z+/_-]{8})(?:[A-Z+/_-]*+[a-z+/_-]++[A-Z]){2}[A-Za-z+/_-]*"""
    r"""|(?:(?<=[=:])|(?<=[=:]["'\x20])|(?<=[=:]\x20["']))[A-Za-z+/_-]{8,})"""
)
WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*$")
WORD_AFTER = re.compile(r"\W*([^\W\d_]+)")
CONTEXT = 40

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 4096

# Tags that may follow each other; a run starts after and ends before a token outside.
ALLOWED = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret of a well-known form, in code points."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _shape(token: str) -> list[str]:
    digits, capitals = sum(map(str.isdigit, token)), sum(map(str.isupper, token))
    letters = sum(map(str.isalpha, token))
    kinds = f"{bool(letters)}{bool(capitals)}{letters > capitals}{len(token) > digits + letters}"
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    size = min(len(token) // 4, 12)
    return [f"size {size}", f"kinds {kinds}", f"kinds {kinds} size {size}", f"digits {8 * digits // len(token)} {size > 2}",
            f"changes {min(8 * changes // len(token), 4)} {size > 2}", f"distinct {min(len(set(token)), 16)}"]


def runs(text: str) -> list[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Runs of neighbouring tokens that could be secrets: their spans and numbered features."""
    found = [m.span() for m in TOKEN.finditer(text)]
    dense = f"text {min(200 * len(found) // (len(text) + 1), 4)} {text.count('=') * 200 > len(text)}" if found else ""
    result, last = [], None
    for a, b in found:
        before = text[max(0, a - CONTEXT) : a]
        word = WORD_BEFORE.search(before)
        after = WORD_AFTER.match(text, b, b + CONTEXT)
        names = [*_shape(text[a:b]), f"word {word[1].lower() if word else ''}", f"after {after[1].lower() if after else ''}", f"left {before[-2:].strip()}",
                 f"right {text[b : b + 1].strip()}", dense]
        numbers = [zlib.crc32(name.encode("utf-8", "replace")) % FEATURES for name in names]
        # Tokens with at most one sign and no space between them are neighbours.
        if last is None or a - last > 1 or text[last:a].isspace():
            result.append(([], []))
        result[-1][0].append((a, b))
        result[-1][1].append(numbers)
        last = b
    return result


def taught_tags(text: str, tokens: list[tuple[int, int]]) -> list[int]:
    """Tags of a run's tokens by the patterns. Long numbers without letters count as outside."""
    spans = [(a if kind != "assign" else b - len(ASSIGN.match(text, a)[2]), b) for a, b, kind in pattern_spans(text) if not text[a:b].isdigit()]
    tags = []
    for a, b in tokens:
        inside = next((s for s in spans if s[0] < b and a < s[1]), None)
        tags.append(OUTSIDE if inside is None else BEGIN if a <= inside[0] or not tags or tags[-1] == OUTSIDE else INSIDE)
    return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class SecretTagger:
    """Linear-chain conditional random field over tokens."""

    def __init__(self) -> None:
        self.weights, self.steps = np.zeros((FEATURES, 3)), np.zeros((3, 3))
        self.weights[:, OUTSIDE] = 0.1

    def train(self, known: list[tuple[list[list[int]], list[int]]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Raise the likelihood of the given tags: (features of each token, tags) of runs."""
        groups = [list(own) for _, own in groupby(sorted(known, key=lambda x: len(x[1])), key=lambda x: len(x[1]))]
        groups = [(np.array([x for x, _ in own]), np.array([y for _, y in own])) for own in groups]
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(rounds):
            of_weights, of_steps = decay * len(known) * self.weights, decay * len(known) * self.steps
            for features, tags in groups:
                scores, moves, n = self.weights[features].sum(axis=2), self.steps + ALLOWED, tags.shape[1]
                ahead, behind = [scores[:, 0] + moves[OUTSIDE]], [np.zeros((len(tags), 3))]
                for k in range(1, n):
                    ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, k])
                    behind.append(_log_sum(moves + (scores[:, n - k] + behind[-1])[:, None, :], 2))
                behind, whole = behind[::-1], _log_sum(ahead[-1], 1)
                for k in range(n):
                    wrong = np.exp(ahead[k] + behind[k] - whole[:, None])
                    wrong[np.arange(len(tags)), tags[:, k]] -= 1
                    np.add.at(of_weights, features[:, k], wrong[:, None, :])
                    if k:
                        pair = ahead[k - 1][:, :, None] + moves + (scores[:, k] + behind[k] - whole[:, None])[:, None, :]
                        of_steps += np.exp(pair).sum(axis=0)
                        np.subtract.at(of_steps, (tags[:, k - 1], tags[:, k]), 1)
            for weights, gradient, square in zip((self.weights, self.steps), (of_weights, of_steps), squares):
                square += gradient**2
                weights -= rate * gradient / np.sqrt(square)

    def tag(self, features: list[list[int]]) -> list[int]:
        """The most likely tags of a run, by the Viterbi algorithm."""
        scores, moves = self.weights[np.array(features)].sum(axis=1), self.steps + ALLOWED
        best, came = scores[0] + moves[OUTSIDE], []
        for score in scores[1:]:
            every = best[:, None] + moves
            came.append(every.argmax(axis=0))
            best = every.max(axis=0) + score
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, "tagged") of each secret that the field finds."""
        found = []
        for tokens, features in runs(text):
            for (a, b), tag in zip(tokens, self.tag(features), strict=True):
                if tag == BEGIN:
                    found.append([a, b, "tagged"])
                elif tag == INSIDE:
                    found[-1][1] = b
        return [tuple(span) for span in found]


def learn_secrets(docs: DataFrame, texts: int = 4000, chars: int = 4000) -> SecretTagger:
    """Fit the field to at most ``texts`` passages of up to ``chars`` characters, half
    of them around a word that often names a secret or a key's usual start."""
    hint = r"(?s)(?i:password|passwd|secret|token|api_?key)|AKIA"
    place = F.greatest(F.regexp_instr(F.col("text"), F.lit(hint)) - chars // 2, F.lit(1))
    passages = docs.where(F.col("text").rlike("[0-9]")).select(
        F.substr("text", place, F.lit(chars)).alias("text"), F.col("text").rlike(hint).alias("hinted"), F.xxhash64("doc_id", "text").alias("order")
    )
    known = []
    for hinted in (True, False):
        # The passages' hashes are ordered first, so that no task sends more than those.
        own = passages.where(F.col("hinted") == hinted)
        first = own.select("order").orderBy("order").limit(texts // 2).collect()
        rows = own.where(F.col("order") <= first[-1][0]).orderBy("order").limit(texts // 2).collect() if first else []
        for row in rows:
            known += [(features, taught_tags(row["text"], tokens)) for tokens, features in runs(row["text"])]
    tagger = SecretTagger()
    if known:
        tagger.train(known)
    return tagger


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and ``secrets`` of every whole text: an array of ``start``, ``end`` (exclusive,
    in code points) and ``kind``, by start. Spans by the patterns are all there; those of
    the field that meet none of them follow as "tagged". Null and empty texts have none."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sure = pattern_spans(text)
                more = [x for x in tagger.spans(text) if all(x[1] <= a or b <= x[0] for a, b, _ in sure)]
                spans = sorted(sure + more, key=lambda x: (x[0], KINDS.index(x[2])))
                found.append([dict(zip(("start", "end", "kind"), span)) for span in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    schema = "doc_id long, secrets array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, schema)


def span_list(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    one = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    return F.array_join(F.transform(secrets, one), ",")


def mask_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all columns and rows stay."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                parts, end = [], 0
                for a, b, _ in sorted([*pattern_spans(text), *tagger.spans(text)]) if text else ():
                    if a >= end:
                        parts += [text[end:a], mark]
                    end = max(end, b)
                texts.append("".join([*parts, text[end:]]) if parts else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(apply, docs.schema)
