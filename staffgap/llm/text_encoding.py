"""Encoding whole texts into token ids with a public tokenizer file.

Most words of a corpus are repeats, so each distinct piece (a run of spaces
and the word after it) is encoded once and its ids are looked up afterwards.
Byte-pair tokenizers with word-wise pre-tokenization never merge across such a
boundary, so the ids equal those of encoding the whole text at once. Pieces of
letters alone go to the tokenizer's model directly, each letter in the form
that the tokenizer's own first steps give it. Texts
for which that does not hold, because they contain other white space or the
tokenizer's own special tokens, are encoded whole.
"""

from __future__ import annotations

import os
import re
import sys
import types
from array import array
from collections.abc import Sequence

import numpy as np

# Spaces and line feeds start a piece, and so does an ASCII sign after a word of Latin
# letters. Any other white space sends a text to the whole-text path. The dotted
# capital I isn't among the letters: in lower case it ends in a combining dot, which
# tokenizers join with a sign after it.
LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F"
PIECE = re.compile(rf"[ \n]*[{LETTERS}]+(?=[\x00-\x40\x5B-\x60\x7B-\x7F]|\Z)|[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")

# Pieces kept in memory before the store starts anew, and texts split at once.
MAX_PIECES = 1_000_000
TEXTS = 200

def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a tokenizer file."""
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self.forms = {letter: form for letter in filter(re.compile(f"[{LETTERS}]").match, map(chr, range(0x250))) if (form := self._form(letter))}
        # What a space before a word adds to it; None if the model can't be given words alone.
        spaced = self._form(" a")
        self.space = spaced.removesuffix(self.forms["a"]) if spaced and "a" in self.forms else None
        self.table = str.maketrans(self.forms)
        self.word = re.compile(f" ?[{''.join(self.forms) or ' '}]+")

    def _form(self, text: str) -> str | None:
        """The one word that the model is given for ``text``."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if self.tokenizer.pre_tokenizer else []
        return words[0][0] if len(words) == 1 else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, missing: set[str]) -> None:
        """Add pieces to those whose ids are known."""
        words = list(filter(self.word.fullmatch, missing)) if self.space is not None else []
        tokenize, table, space = self.tokenizer.model.tokenize, self.table, self.space
        for word in words:
            form = space + word[1:].translate(table) if word[0] == " " else word.translate(table)
            self.pieces[word] = array("I", [token.id for token in tokenize(form)]).tobytes()
        others = list(missing.difference(words))
        self.pieces.update(zip(others, self._ids(others), strict=True))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        found = []
        for at in range(0, len(texts), TEXTS):
            if len(self.pieces) > MAX_PIECES:
                self.pieces.clear()
            split: list[list[str] | str] = []
            for text in texts[at : at + TEXTS]:
                text = text or ""
                whole = OTHER_SPACE.search(text) or any(token in text for token in self.special)
                split.append(text if whole else PIECE.findall(text))
            self._learn(set().union(*(x for x in split if isinstance(x, list))).difference(self.pieces))
            find = self.pieces.__getitem__
            found += [b"".join(map(find, x)) if isinstance(x, list) else self._ids([x])[0] for x in split]
        return found


def process_encoder(definition: str) -> TextEncoder:
    """The encoder for ``definition`` that this process keeps between tasks.

    Functions shipped by value get new globals with every task, so the encoder
    and the pieces it knows are kept in a module registered with the process.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    kept = sys.modules.setdefault("staffgap_text_encoders", types.ModuleType("staffgap_text_encoders")).__dict__
    return kept.get(definition) or kept.setdefault(definition, TextEncoder(definition))
