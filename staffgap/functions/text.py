"""Text normalization for IDs, names, titles and store labels."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgap.config import DISPLAY_PREFIXES, STORE_PREFIXES

# Python's notion of white space: Unicode white space plus the four
# information separators U+001C..U+001F, which Java's \s does not cover.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c) -> Column:
    """Person ID key: upper-case, keep only digits and ``K``; NULL gives ``''``.

    No check-digit test is made and leading zeros stay, so ``30.012.345-k``,
    ``30012345-K`` and ``30012345K`` all give ``30012345K``.
    """
    return F.regexp_replace(F.upper(F.coalesce(_col(c), F.lit(""))), "[^0-9K]", "")


def normalize_text(c) -> Column:
    """Upper-case, collapse every run of white space to one space and trim.

    Accents are kept; NULL gives ``''``.
    """
    spaced = F.regexp_replace(F.upper(F.coalesce(_col(c), F.lit(""))), WHITESPACE_RUN, " ")
    return F.btrim(spaced, F.lit(" "))


def normalize_code(c) -> Column:
    """Cost-center code: trimmed of white space and upper-cased; NULL stays NULL."""
    return F.regexp_replace(F.upper(_col(c)), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def normalize_header(c) -> Column:
    """Header cell: no-break spaces as spaces, trimmed, upper-cased."""
    spaced = F.regexp_replace(_col(c), "\u00a0", " ")
    return F.upper(F.regexp_replace(spaced, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", ""))


def fold_accents(text: str) -> str:
    """Compatibility decomposition without combining marks."""
    return "".join(x for x in unicodedata.normalize("NFKD", text) if not unicodedata.combining(x))


@lru_cache(maxsize=1)
def _accent_tables() -> tuple[str, str, str]:
    """How characters fold, as literals for :func:`strip_accents`.

    The first two are arguments of ``translate``: characters that fold to one
    other character, and then those that vanish. The last is a map
    (``str_to_map``) of characters that fold to several.
    """
    single, several, deleted = {}, {}, []
    for cp in (*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)):
        ch = chr(cp)
        folded = fold_accents(ch)
        if not folded:
            deleted.append(ch)
        # Beyond the scripts of names, only what turns into letters or digits of a key matters.
        elif folded != ch and (cp < 0x3000 and len(folded) == 1 or re.search("[A-Za-z0-9]", folded)):
            (single if len(folded) == 1 else several)[ch] = folded
    return (
        "".join((*single, *deleted)), "".join(single.values()),
        "\n".join(f"{ch}\t{folded}" for ch, folded in several.items()),
    )


def strip_accents(c) -> Column:
    """Remove accents: NFKD decomposition with combining marks dropped.

    ``Ñ`` becomes ``N``, ``Ⅱ`` becomes ``II`` and full-width letters become plain
    ones. Characters above U+3000 whose form holds no Latin letter or
    digit stay as they are.
    """
    matching, replace, forms = _accent_tables()
    # Cut around characters that are still not ASCII; most texts are one piece, which the map doesn't know.
    pieces = F.split(F.translate(_col(c), matching, replace), r"(?<=[^\x00-\x7F])|(?=[^\x00-\x7F])")
    known = F.str_to_map(F.lit(forms), F.lit("\n"), F.lit("\t"))
    form = lambda piece: F.when(piece > "\x7f", F.try_element_at(known, piece))
    return F.array_join(F.transform(pieces, lambda piece: F.coalesce(form(piece), piece)), "")


def _prefix_regex(prefixes) -> str:
    groups = "".join(
        "(?:" + _regex_literal(p.rstrip(" ")) + r" [\s\x{1c}-\x{1f}]*)?" for p in prefixes
    )
    return "(?U)^" + groups


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def strip_prefixes(c, prefixes=STORE_PREFIXES) -> Column:
    """Remove each prefix at most once, in order, left-trimming after each."""
    return F.regexp_replace(_col(c), _prefix_regex(prefixes), "")


def store_key(c, prefixes=STORE_PREFIXES) -> Column:
    """Normalized store name used to match roster labels with budget names.

    Text normalization, accent removal, one pass of prefix removal, then every
    run outside ``A-Z0-9`` becomes one space and the result is trimmed. So
    ``OXXO TIENDA X`` gives ``X`` and ``TIENDA OXXO X`` gives ``OXXO X``.
    NULL gives ``''``.
    """
    unprefixed = strip_prefixes(strip_accents(normalize_text(c)), prefixes)
    return F.btrim(F.regexp_replace(unprefixed, "[^A-Z0-9]+", " "), F.lit(" "))


def display_name(c, prefixes=DISPLAY_PREFIXES) -> Column:
    """Store display name: normalized text without the brand prefixes.

    Accents and punctuation stay.
    """
    return strip_prefixes(normalize_text(c), prefixes)
