"""SentencePiece segmentations drawn at random, and their lossless decoding.

All ways to cut a word into pieces of the vocabulary form a lattice. Forward filtering
sums the weight of all paths to each position; going backward from the word's end,
pieces are drawn in proportion to the paths through them, so every segmentation comes up
with its exact probability. Draws depend on the row's key, the word's place in the text and
the number of pieces drawn alone: a row gets the same pieces in every run and partitioning.

No piece runs past the start of a word (with the spaces before it), so words are sampled
independently, and lattices are built once for the distinct words of a few megabytes, all of
them side by side.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.llm.texts import map_texts

#: A word takes the spaces before it; a line break stands alone.
_WORDS = re.compile(r" *[^ \n]+| +|\n")

#: Characters outside the vocabulary become byte pieces, at this log weight.
BYTES_WEIGHT = -20.0

#: Multiplier of the rolling hash that finds pieces, and of the draws' counter.
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)

#: Leading bits by which hashes are looked up; few hashes share them.
_LEADING = 17

#: From here on, a number in a lattice means a character spelled in bytes.
_SPELLED = 1 << 24


class Vocabulary(NamedTuple):
    """Pieces of a model with byte fallback, by the hash of their text and of all its beginnings."""

    hashes: np.ndarray  #: ascending, with a last one that no text has
    first: np.ndarray  #: where the hashes begin that share their leading ``_LEADING`` bits
    piece: np.ndarray  #: the piece's id, or -1 for a mere beginning
    weight: np.ndarray  #: log weight
    byte_ids: np.ndarray  #: the piece of each byte
    texts: list[bytes]  #: what each id decodes to


def load_vocabulary(model_file: str, smoothing: float) -> Vocabulary:
    """Read a SentencePiece model.

    Merge ranks stand for frequencies by Zipf's law: the probability of a piece of rank r is in
    proportion to ``(r + 1) ** -smoothing``. The lower ``smoothing``, the more even the draws.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    found: dict[int, tuple[int, float]] = {}
    byte_ids, texts = np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        text = name.replace("▁", " ")
        if model.is_byte(i):
            byte_ids[int(name[1:-1], 16)] = i
            texts.append(bytes([int(name[1:-1], 16)]))
            continue
        texts.append(b"" if model.is_control(i) or model.is_unknown(i) else text.encode())
        if not texts[-1] or not _WORDS.fullmatch(text):
            continue  # never drawn: it would run into the next word
        value = 0
        for c in text:
            value = (value + ord(c) + 1) * int(_BASE) % 2**64
            found.setdefault(value, (-1, 0.0))
        found[value] = (i, -smoothing * float(np.log1p(max(0.0, -model.get_score(i)))))
    found[2**64 - 1] = (-1, 0.0)
    hashes, total = sorted(found), float(np.log(sum(np.exp(w) for i, w in found.values() if i >= 0)))
    ordered = np.array(hashes, np.uint64)
    first = np.searchsorted(ordered, np.arange(1 << _LEADING, dtype=np.uint64) << np.uint64(64 - _LEADING))
    return Vocabulary(ordered, first, np.array([found[h][0] for h in hashes], np.int32), np.array([found[h][1] - total for h in hashes]), byte_ids, texts)


def _find(value: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Position of the first hash that is not below each value."""
    at = v.first[value >> np.uint64(64 - _LEADING)]
    below = np.nonzero(v.hashes[at] < value)[0]
    while len(below):
        at[below] += 1
        below = below[v.hashes[at[below]] < value[below]]
    return at


class _Lattice(NamedTuple):
    """Lattices of many words side by side.

    Nodes are the places before, between and after a word's characters. They are numbered by place, then
    by word with the longest first, so all that is reached after n characters lies together.
    """

    offset: np.ndarray  #: first node of each place
    last: np.ndarray  #: last node of each word
    start: np.ndarray  #: of each edge, in order of ``end``
    end: np.ndarray
    weight: np.ndarray
    piece: np.ndarray


def _lattice(words: list[str], v: Vocabulary) -> _Lattice:
    """All pieces in the words; a character that is no piece is spelled in bytes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    rank, length = np.empty_like(order), lengths[order]
    rank[order] = np.arange(len(order))
    as_long = np.bincount(length)[::-1].cumsum()[::-1]  # words with n characters or more
    offset = np.append(0, np.cumsum(as_long))
    place = np.repeat(np.arange(len(as_long)), as_long)
    word = np.arange(len(place)) - offset[place]
    is_end, following = length[word] == place, (offset[place + 1] + word).astype(np.int32)
    flat = np.frombuffer("".join([*words, " "]).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    letters = flat[(np.cumsum(lengths) - lengths)[order][word] + place]
    start = np.nonzero(~is_end)[0].astype(np.int32)  # a few megabytes of words have far fewer nodes than fit
    end, value, parts = start, np.zeros(len(start), np.uint64), []
    while len(start):
        value = (value + letters[end]) * _BASE
        at = _find(value, v)
        known, end = v.hashes[at] == value, following[end]
        whole = known & (v.piece[at] >= 0)
        if not parts:
            parts.append((start[~whole], end[~whole], np.full((~whole).sum(), BYTES_WEIGHT), (_SPELLED - 1 + letters[start[~whole]].astype(np.int64)).astype(np.int32)))
        parts.append((start[whole], end[whole], v.weight[at[whole]], v.piece[at[whole]]))
        known &= ~is_end[end]
        start, end, value = start[known], end[known], value[known]
    edges = [np.concatenate(column) for column in zip(*parts)]
    by_end = np.argsort(edges[1], kind="stable")  # few sorted runs
    return _Lattice(offset, offset[lengths] + rank, *(column[by_end] for column in edges))


def sample_words(words: list[str], tokens: np.ndarray, keys: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Draw a segmentation for each token.

    ``tokens``: indices into ``words``; ``keys``: what each token's draws depend on. Returns the
    pieces of all tokens in a row and how many each has.
    """
    offset, last, start, end, weight, piece = _lattice(words, v)
    first_edge = np.searchsorted(end, np.arange(offset[-1] + 1))  # of each node; the next node's is where they stop
    total, share = np.zeros(offset[-1]), np.empty(len(start))
    for before, here, after in zip(offset, offset[1:], offset[2:]):
        a, b = first_edge[here], first_edge[after]
        level = total[before:before + after - here]  # of each word, one character back
        paths = np.exp(total[start[a:b]] - level[end[a:b] - here] + weight[a:b])
        groups = first_edge[here:after] - a
        sums = np.add.reduceat(paths, groups)
        total[here:after] = np.log(sums) + level
        share[a:b] = paths / sums[end[a:b] - here]
    running = np.append(0.0, np.cumsum(share))  # grows by 1 from node to node
    node, token, drawn, counts = last[tokens], np.arange(len(tokens)), [], np.zeros(len(tokens), np.int64)
    while len(token):
        edge, final = first_edge[node], first_edge[node + 1] - 1
        aim = running[edge] + _uniform(keys[token] + np.uint64(len(drawn) * int(_STEP) % 2**64))
        pending = np.nonzero((running[edge + 1] <= aim) & (edge < final))[0]
        while len(pending):
            edge[pending] += 1
            pending = pending[(running[edge[pending] + 1] <= aim[pending]) & (edge[pending] < final[pending])]
        drawn.append((token, piece[edge]))
        counts[token] += 1
        node = start[edge]
        onward = node >= offset[1]
        node, token = node[onward], token[onward]
    ends, ids = np.cumsum(counts), np.zeros(counts.sum(), np.int64)
    for back, (which, what) in enumerate(drawn):
        ids[ends[which] - 1 - back] = what
    return _spell(ids, counts, v)


def _uniform(key: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 that looks random, for each 64-bit key."""
    key = (key ^ key >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ key >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (key ^ key >> np.uint64(31)) / 2.0**64


def _spell(ids: np.ndarray, counts: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Put byte pieces in the place of characters outside the vocabulary."""
    spelled = np.nonzero(ids >= _SPELLED)[0]
    if not len(spelled):
        return ids, counts
    characters, which = np.unique(ids[spelled] - _SPELLED, return_inverse=True)
    bytes_of = [np.frombuffer(chr(c).encode(), np.uint8) for c in characters]
    width = np.ones(len(ids), np.int64)
    width[spelled] = np.array([len(b) for b in bytes_of])[which]
    out, at = np.repeat(ids, width), np.cumsum(width) - width
    for k, spelling in enumerate(bytes_of):
        for i, byte in enumerate(spelling):
            out[at[spelled[which == k]] + i] = v.byte_ids[byte]
    return out, np.add.reduceat(width, np.cumsum(counts) - counts)


def sample_texts(texts: list[bytes | None], keys: list[int], v: Vocabulary) -> list[np.ndarray]:
    """The pieces of each text. As in training such models, a space is put before a text that is not empty."""
    words = [_WORDS.findall(" " + text.decode()) if text else [] for text in texts]
    size = np.array(list(map(len, words)))
    if not size.any():
        return [np.zeros(0, np.int32) for _ in texts]
    tokens = list(chain.from_iterable(words))
    index = dict.fromkeys(tokens)
    index = dict(zip(index, range(len(index))))
    ordinal = np.arange(len(tokens)) - np.repeat(np.cumsum(size) - size, size)
    token_keys = _mixed(np.repeat(np.array(keys, np.int64).view(np.uint64), size) + ordinal.astype(np.uint64) * _BASE)
    ids, counts = sample_words(list(index), np.fromiter(map(index.__getitem__, tokens), np.int64, len(tokens)), token_keys, v)
    ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(size))]
    return np.split(ids.astype(np.int32), ends[1:-1])


def _mixed(key: np.ndarray) -> np.ndarray:
    return (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def decode(ids: np.ndarray, v: Vocabulary) -> bytes:
    """The text whose pieces these are."""
    return b"".join(map(v.texts.__getitem__, ids.tolist()))[1:]


def sample_segmentations(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", model_file: str | None = None, smoothing: float = 1.0, seed: int = 42) -> DataFrame:
    """``doc_id``, ``pieces`` (ids of the model), ``n_pieces`` and ``lossless``, for every row.

    ``lossless``: the pieces were decoded and gave the text back. Null texts have null pieces, empty ones none. Rows
    with the same id and text get the same pieces. ``model_file`` defaults to the 32,000-piece
    model in the folder that TOKENIZER_DIR names; only the driver reads it.
    """
    v = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), smoothing)

    def compute(texts, keys):
        pieces = sample_texts(texts, keys, v)
        same = [None if t is None else decode(p, v) == t for t, p in zip(texts, pieces)]
        arrays = pa.ListArray.from_arrays(
            pa.array([None if t is None else int(at) for t, at in zip(texts, np.cumsum([0, *map(len, pieces)]))] + [sum(map(len, pieces))], pa.int32()), pa.array(np.concatenate(pieces)))
        return [arrays, [None if t is None else len(p) for t, p in zip(texts, pieces)], same]

    fields = [("pieces", T.ArrayType(T.IntegerType()), pa.list_(pa.int32())), ("n_pieces", T.IntegerType(), pa.int32()), ("lossless", T.BooleanType(), pa.bool_())]
    keyed = docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("_text"), F.xxhash64(F.col(doc_id), F.lit(seed)).alias("_key"))
    return map_texts(keyed, [doc_id], "_text", fields, compute, also=["_key"])
