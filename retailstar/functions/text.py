"""Text normal form for natural keys and lookups.

Codes, places and lookup names compare ignoring case, accents and trailing
blanks. The normal form is: trailing blanks removed, accented Latin letters
reduced to their base letter, then upper-cased. It is a JVM-side
``translate`` plus ``rtrim`` and ``upper``, so it stays in generated code.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER_WITH = re.compile(r"LATIN (SMALL|CAPITAL) LETTER ([A-Z]) WITH ")


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode names.

    Covers all accented Latin letters up to U+1EFF: every code point named
    "LATIN ... LETTER x WITH ..." maps to x in the same case. Combining marks
    come last and have no counterpart, so translating removes them.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        m = _LETTER_WITH.match(unicodedata.name(ch, ""))
        if m:
            base = m.group(2)
            src.append(ch)
            dst.append(base if m.group(1) == "CAPITAL" else base.lower())
    src += map(chr, range(0x0300, 0x0370))
    return "".join(src), "".join(dst)


ACCENTED, BASE_LETTERS = _accent_table()


def strip_accents(c: Column) -> Column:
    return F.translate(c, ACCENTED, BASE_LETTERS)


def normal_form(c: Column | str) -> Column:
    """Trailing blanks removed, accents removed, upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_accents(F.rtrim(c)))


def normal_form_py(s: str | None) -> str | None:
    """The same normal form for one Python string (used for parameters)."""
    if s is None:
        return None
    s = s.rstrip(" ")
    s = s.translate(str.maketrans(ACCENTED[: len(BASE_LETTERS)], BASE_LETTERS, ACCENTED[len(BASE_LETTERS) :]))
    return s.upper()


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")
