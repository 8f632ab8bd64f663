"""Fill-in-the-middle examples, made with a piece table.

A document is never rewritten while it is cut and rearranged.  It is a list of
pieces, each naming a stretch of an immutable buffer: the text, or the sentinels
that mark the parts.  Cutting splits a piece in two, an arrangement permutes the
parts, and only writing the pieces one after the other gives the new text.
Reading it back finds the sentinels, and the inverse permutation restores the text.

The cuts and the form of a document hang on the hash of its id alone, so they
stay the same however the documents are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What comes before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: For each form the parts in the order of its text: prefix 0, suffix 1, middle 2.
ARRANGEMENTS = {"plain": (), "psm": (0, 1, 2), "spm": (1, 0, 2)}
#: The parts in the order of the document.
READING_ORDER = (0, 2, 1)

RESULT = ("n bigint, form string, prefix_chars bigint, middle_chars bigint, "
          "pieces array<struct<buffer:int,start:int,length:int>>, output_sha256 string, restored_sha256 string")


class Piece(NamedTuple):
    """``length`` characters of a buffer from ``start`` on."""

    buffer: int
    start: int
    length: int


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after character ``at``; the one that holds it is split."""
    before = []
    for i, piece in enumerate(pieces):
        if at < piece.length:
            head = [piece._replace(length=at)] if at else []
            return before + head, [Piece(piece.buffer, piece.start + at, piece.length - at), *pieces[i + 1:]]
        before.append(piece)
        at -= piece.length
    return before, []


def stretches(pieces: Iterable[Piece], buffers: tuple[str, ...]) -> Iterator[str]:
    """The text of each piece."""
    for buffer, start, length in pieces:
        yield buffers[buffer][start:start + length]


def digest(parts: Iterable[str]) -> str:
    """SHA-256 of the parts' UTF-8, one after the other."""
    found = hashlib.sha256()
    for part in parts:
        found.update(part.encode("utf-8", "surrogatepass"))
    return found.hexdigest()


def unit_ends(text: str) -> np.ndarray:
    """Where the first 0, 1, 2, ... units of ``text`` end: runs of the letters A to Z, and single other characters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points | 32) - np.uint32(97) < 26
    inside = np.append(letter[1:] & letter[:-1], False) if len(points) else letter
    return np.append(0, np.flatnonzero(~inside) + 1)


def arranged(parts: list[list[Piece]], form: str) -> list[Piece]:
    """The parts (prefix, suffix, middle) in the order of ``form``, each after its sentinel (buffer 1)."""
    starts = np.cumsum([0, *map(len, SENTINELS)])
    return [piece for part in ARRANGEMENTS[form]
            for piece in (Piece(1, int(starts[part]), len(SENTINELS[part])), *parts[part])]


def restored(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that give the document it was made from."""
    order = ARRANGEMENTS[form]
    if not order:
        return [Piece(0, 0, len(output))]
    found, end = {}, 0
    for part, following in zip(order, (*order[1:], None), strict=True):
        start = end + len(SENTINELS[part])
        end = len(output) if following is None else output.index(SENTINELS[following], start)
        found[part] = Piece(0, start, end - start)
    return [found[part] for part in READING_ORDER]


def transform(doc_id: str, text: str, seed: int, plain_percent: int, spm_percent: int) -> tuple:
    """One document's row of the result."""
    draws = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, kind, order = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    ends = unit_ends(text)
    whole, form, parts = [Piece(0, 0, len(text))], "plain", None
    if text and kind % 100 < 100 - plain_percent and not any(sentinel in text for sentinel in SENTINELS):
        form = "spm" if order % 100 < spm_percent else "psm"
        start, end = sorted(int(ends[draw % len(ends)]) for draw in (first, second))
        prefix, rest = cut(whole, start)
        middle, suffix = cut(rest, end - start)
        parts = [prefix, suffix, middle]
    pieces = arranged(parts, form) if parts else whole
    buffers = text, "".join(SENTINELS)
    output = "".join(stretches(pieces, buffers))
    chars = (start, end - start) if parts else (None, None)
    return (len(ends) - 1, form, *chars, [piece._asdict() for piece in pieces], digest(stretches(pieces, buffers)),
            digest(stretches(restored(output, form), (output,))))


def fill_in_middle(doc_id: Column, text: Column, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """Turn each text into a fill-in-the-middle example: a struct that describes it and how it was cut.

    A text of ``n`` units (runs of the letters A to Z, or single other characters)
    is cut at two of its ``n + 1`` places.  Form ``psm`` has the prefix first,
    ``spm`` the suffix, and the middle comes last in both.  About
    ``plain_percent`` of the texts, empty ones and those that hold a sentinel stay
    ``plain`` and have no part lengths.  ``pieces`` is the new text as stretches
    of the text (buffer 0) and of the joined sentinels (buffer 1); see :func:`written`.
    ``restored_sha256`` is of the text rebuilt from the new text and its form.
    A null text counts as empty, a null id as an empty one; rows with equal ids are cut by the same draws.
    """
    @F.pandas_udf(RESULT)
    def make(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [transform(doc, text, seed, plain_percent, spm_percent)
                for doc, text in zip(ids.fillna(""), texts.fillna(""), strict=True)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "pieces",
                                            "output_sha256", "restored_sha256"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
    return make(doc_id.cast("string"), text)


def written(text: Column, pieces: Column) -> Column:
    """The text that ``pieces`` describe."""
    buffer = lambda piece: F.when(piece["buffer"] == 0, F.coalesce(text, F.lit(""))).otherwise("".join(SENTINELS))
    return F.array_join(F.transform(pieces, lambda p: F.substring(buffer(p), p["start"] + 1, p["length"])), "")
