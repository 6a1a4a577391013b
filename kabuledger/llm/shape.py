"""Counts that describe the form of a text, not what it says."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

#: Frequent short words by language; between them they tell running prose from lists and junk.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he are this at from or an have had they which one you were all her she there would their we him been has when who will no more if out so up said what its about than into them can only other time new some could these two may first then do any like my now over such our man me even most made after also did many",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont la avec ou son lui nous comme mais on si leur être cette ses aux deux même ont elle y fait tout sans ces été était peut entre",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son dos también fue había era muy años hasta desde está mi porque",
}

#: Position of each common word in the counts.
WORD_INDEX = {w.encode(): i for i, w in enumerate(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))}

#: Classes of characters, told apart by their first byte: small, capital, digit, stop, symbol, other mark, beyond ASCII.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"#*$%&|<>", b"!+/=@[\\]^_`{}~", bytes(range(0xC0, 0x100))]
SYMBOLS = list(CLASSES[4])
_CLASS_OF = np.zeros((256, len(CLASSES)))
for _i, _bytes in enumerate(CLASSES):
    _CLASS_OF[list(_bytes), _i] = 1


class Shape(NamedTuple):
    n_words: int
    word_chars: int  #: characters in words
    n_symbols: int
    n_dup_lines: int  #: lines with a word that equal an earlier line
    n_repeat_words: int  #: words in windows of three that occur more than once
    n_lines: int
    n_distinct: int  #: different words
    classes: np.ndarray  #: characters of each class
    common: np.ndarray  #: occurrences of each common word


def _repeated(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    seen = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = seen[:-2] * np.uint64(0x9E3779B97F4A7C15) + seen[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + seen[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= found
    return int(covered.sum())


def shape_of(text: bytes | None) -> Shape:
    """Words are what white space of ASCII separates; a null text has none."""
    text = text or b""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    common = np.zeros(len(WORD_INDEX), np.int64)
    for word, n in Counter(filter(WORD_INDEX.__contains__, words)).items():
        common[WORD_INDEX[word]] = n
    characters = len(text) - by_byte[0x80:0xC0].sum()
    return Shape(len(words), int(characters - by_byte[9:14].sum() - by_byte[32]), int(by_byte[SYMBOLS].sum()), len(lines) - len(set(lines)),
                 _repeated(words), len(lines), len(set(words)), by_byte @ _CLASS_OF, common)
