"""Filter vocabularies: the banned symbols and the English and Hebrew stop lists.

The stop lists ship as UTF-8 text files, one entry per line, in ``stopwords/``; a line starting
with ``# `` is a comment. A caller may pass any other iterable of words to the filters instead.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

# Banned symbols: a word containing any of them drops its record. This is all ASCII punctuation
# except the backslash, plus the bullet U+2022; digits are allowed. The double quote is listed
# twice, so the list has 33 entries and 32 distinct symbols.
SYMBOLS = ["+", "'", ",", "`", "/", "-", "@", '"', "!", "#", "*", "%", "^", "(", ")", "$", "[",
           "]", ">", "<", "•", "~", '"', "&", "_", "{", "}", "=", "|", "?", ";", ":", "."]

LANGUAGES = ("eng", "heb")


def symbol_class(symbols=SYMBOLS) -> str:
    """A Java/RE2 regular-expression character class matching any of ``symbols``."""
    inner = "".join(re.escape(s) if s.isascii() else s for s in dict.fromkeys(symbols))
    return "[" + inner + "]"


@lru_cache(maxsize=None)
def stop_words(stop_list: str) -> tuple[str, ...]:
    """The shipped stop list ``'eng'`` or ``'heb'``, in file order."""
    if stop_list not in LANGUAGES:
        raise ValueError(f"unknown stop list {stop_list!r}; expected one of {LANGUAGES}")
    text = resources.files(__package__).joinpath("stopwords", f"{stop_list}.txt").read_text("utf-8")
    return tuple(w for w in text.split("\n") if w and not w.startswith("# "))
