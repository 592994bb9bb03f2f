"""Text rules shared by the scorer and the token reports.

A token is a run of characters between Unicode white space. Outer ASCII
punctuation is stripped from a token unless two or fewer characters would be
left, which keeps emoticons such as ``:)`` and ``<3`` intact. Tokens are
compared in lower case.

The same rules exist twice: as Spark column expressions (JVM side, used by
the batch reports) and as plain Python (used inside Arrow-batched UDFs).
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
WHITE_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = string.punctuation


def _java_class(code_points) -> str:
    return "[" + "".join(f"\\x{{{cp:X}}}" for cp in code_points) + "]"


def _java_escape(chars: str) -> str:
    return "".join("\\" + c for c in chars)


# Java regular expressions used by Spark's split / regexp functions.
WS_CLASS = _java_class(WHITE_SPACE_CODE_POINTS)
WS_RUN = WS_CLASS + "+"
PUNCT_CLASS = "[" + _java_escape(ASCII_PUNCTUATION) + "]"
OUTER_PUNCT = f"^{PUNCT_CLASS}+|{PUNCT_CLASS}+$"
OUTER_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"
BLANK_TEXT = f"^{WS_CLASS}*$"
# A mention: '@' followed by letters, digits or underscores.
MENTION = r"^@([\p{L}\p{Nd}_]+)"

# Python equivalents.
_PY_WS = re.compile("[" + "".join(chr(cp) for cp in WHITE_SPACE_CODE_POINTS) + "]+")


# --------------------------------------------------------------------------
# Spark column expressions
# --------------------------------------------------------------------------


def raw_tokens(text: Column) -> Column:
    """White-space separated pieces of ``text``, empty pieces removed."""
    return F.filter(F.split(text, WS_RUN), lambda t: t != F.lit(""))


def strip_token(tok: Column) -> Column:
    """Strip outer ASCII punctuation unless two or fewer characters remain."""
    stripped = F.regexp_replace(tok, OUTER_PUNCT, "")
    return F.when(F.char_length(stripped) <= 2, tok).otherwise(stripped)


def tokens(text: Column) -> Column:
    """Tokens of ``text`` with the punctuation rule applied, case kept."""
    return F.transform(raw_tokens(text), strip_token)


def lower_tokens(text: Column) -> Column:
    """Tokens of ``text`` in lower case, as matched against the lexicon."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def is_all_caps(tok: Column) -> Column:
    """True when a token is written in capitals: it equals its upper case and
    differs from its lower case."""
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, OUTER_WS, "")


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of Unicode white space."""
    return F.regexp_like(text, F.lit(BLANK_TEXT))


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of a single character in ``text``."""
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))


def mentions(text: Column) -> Column:
    """Lower-cased user names mentioned with '@', one entry per mention."""
    users = F.transform(raw_tokens(text), lambda t: F.regexp_extract(t, MENTION, 1))
    return F.transform(F.filter(users, lambda u: u != F.lit("")), lambda u: F.lower(u))


# --------------------------------------------------------------------------
# Plain Python (inside UDFs)
# --------------------------------------------------------------------------


def py_tokens(text: str) -> list[str]:
    """Python twin of :func:`tokens`."""
    out = []
    for piece in _PY_WS.split(text):
        if not piece:
            continue
        stripped = piece.strip(ASCII_PUNCTUATION)
        out.append(piece if len(stripped) <= 2 else stripped)
    return out


def py_is_all_caps(tok: str) -> bool:
    return tok == tok.upper() and tok != tok.lower()
