"""Token ids of whole texts through the ``tokenizers`` library.

A byte-pair tokenizer first splits a text into pieces and never merges across them, so a
piece has the same ids wherever it stands.  Each task therefore encodes a distinct piece
once and looks repeats up, which is many times faster than encoding running text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Unicode white space, as the tokenizers' own split patterns see it.
SPACE = "\t-\r \x85\xa0  -     　"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word with the one space before it (cut from plain punctuation that follows), or white
#: space up to that space.
PIECE = re.compile(
    f" ?[{LETTER}]+(?=[{SPACE},.!$%&*#|])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Kinds of bytes in UTF-8, as bits: white space, and of it all but the space; one that surely
#: begins a character other than white space; a plain letter; the two bytes of other Latin and of
#: Cyrillic letters (but 0xC4, whose dotted capital I becomes a letter and a mark in lower case);
#: punctuation that never belongs to a word.
WHITE, BREAK, FIRST, PLAIN, LEAD, TAIL, STOP = (1 << bit for bit in range(7))
KINDS = np.zeros(256, np.uint8)
KINDS[[*b"\t\n\v\f\r"]] = WHITE | BREAK
KINDS[ord(" ")] = WHITE
KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = FIRST
KINDS[[c for c in range(0x80) if chr(c).isalpha()]] |= PLAIN
KINDS[[0xC3, 0xC5, 0xD0, 0xD1]] |= LEAD
KINDS[[c for c in range(0x80, 0xC0) if c not in b"\x97\xb7"]] = TAIL
KINDS[[*b",.!$%&*#;:?)"]] |= STOP
#: Distinct pieces remembered by a Python worker before it starts afresh, to bound its memory.
MOST_PIECES = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_begins(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie in a row and themselves begin at ``starts``.

    A piece is a word with the one space before it, or what is left between such words.
    Where a byte alone doesn't tell, as in rare white space, nothing is cut.
    """
    kind = KINDS[data]
    begins = np.zeros(len(data), bool)
    last, this = kind[:-1], kind[1:]
    first = this & FIRST > 0
    first[starts[starts > 0] - 1] = False
    begins[:-1] = (last & WHITE > 0) & first
    begins[1:] |= (last & BREAK > 0) & first
    stops = np.flatnonzero(this & STOP) + 1
    letter = (kind[stops - 1] & PLAIN > 0) | (kind[stops - 1] & TAIL > 0) & (kind[stops - 2] & LEAD > 0)
    begins[stops[letter]] = True
    begins[starts] = True
    return np.flatnonzero(begins)


class Encoder(dict):
    """Maps a piece to its number; the numbers lead to its ids."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        normalizer = tokenizer.normalizer
        self._normalize = normalizer.normalize_str if normalizer else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        # A plain word is never split, so its characters can be mapped one by one.
        plain = [chr(c) for c in range(0x100) if re.match(f"[ {LETTER}]", chr(c))]
        self._plain = re.compile(f" ?[{LETTER}]+").fullmatch
        self._characters = {
            ord(c): "".join(part for part, _ in self._split(self._normalize(c))) for c in plain
        }
        self._ids = array("I")
        self._ends = array("q", [0])

    def __missing__(self, piece: str) -> int:
        if self._plain(piece):
            parts = [piece.translate(self._characters)]
        else:
            parts = [part for part, _ in self._split(self._normalize(piece))]
        for part in parts:
            self._ids.extend([token.id for token in self._merge(part)])
        self._ends.append(len(self._ids))
        self[piece] = number = len(self._ends) - 2
        return number

    def _make_room(self) -> None:
        if len(self) > MOST_PIECES:
            self.clear()
            self._ids, self._ends = array("I"), array("q", [0])

    def _join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces in a row; how many come before each piece, and at last all of them."""
        ends = np.frombuffer(self._ends, np.int64)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        before = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)
        return np.frombuffer(self._ids, np.uint32)[places] if len(places) else np.empty(0, np.uint32), before

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; none for null or empty text."""
        self._make_room()
        pieces = PIECE.findall(text or "")
        return self._join(np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces)))[0]

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.

        For many texts this is faster than one by one: each piece is looked up once for all.
        """
        self._make_room()
        encoded = [(text or "").encode() for text in texts]
        lengths = np.array([len(text) for text in encoded], np.int64)
        data, text_ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(lengths)
        begins = piece_begins(data, (text_ends - lengths)[lengths > 0])
        offsets = pa.py_buffer(np.append(begins, len(data)))
        pieces = pa.LargeStringArray.from_buffers(len(begins), offsets, pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        ids, before = self._join(numbers[pieces.indices.to_numpy()])
        return ids, np.diff(before[np.searchsorted(begins, text_ends)], prepend=0)

    @staticmethod
    @lru_cache(maxsize=2)
    def of(path: str) -> Encoder:
        """The worker's own encoder for a vocabulary file, kept between its tasks."""
        return Encoder(path)

    def encode_with_end(self, text: str | None, end: int = 0) -> np.ndarray:
        """The ids of ``text`` and the id that ends a document."""
        return np.append(self.encode(text), np.uint32(end))
