"""Splitting text for byte-level BPE, and caching what each piece encodes to.

The split pattern never joins a blank that precedes a non-blank to the piece
before it. So a text may first be cut at such blanks, which is cheap, and the
pattern and the merges run once for each distinct chunk only.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

#: Contractions, runs of letters, digits or other signs with a leading blank, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of Unicode; U+001C to U+001F don't belong to it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\s+", f"[{_SPACE}]+").replace(r"\S", f"[^{_SPACE}]"))
_CUT = re.compile(r" (?=\S)")
#: Entries of a worker's cache; a full cache starts anew, which costs time only.
CACHE = 150_000
#: Longer chunks aren't kept, so that a full cache takes tens of megabytes whatever the texts.
LONGEST = 64


def pieces(text: str) -> list[str]:
    """The matches of the split pattern."""
    return _SPLIT.findall(text)


def encoded_chunks(text: str, cache: dict, encode: Callable[[list[str]], list]) -> list:
    """``encode`` of each chunk of ``text``, in order; ``cache`` holds those seen before.

    ``encode`` takes the chunks that are missing, each once.
    """
    if not text:
        return []
    first, *rest = _CUT.split(text)
    chunks = [first] if first else []
    chunks += [" " + c for c in rest]
    try:
        return [cache[c] for c in chunks]
    except KeyError:
        if len(cache) > CACHE:
            cache.clear()
        missing = list({c: None for c in chunks if c not in cache})
        new = dict(zip(missing, encode(missing), strict=True))
        cache.update((c, ids) for c, ids in new.items() if len(c) <= LONGEST)
        return [new[c] if c in new else cache[c] for c in chunks]
