"""Files of token ids: documents in order of their ids, coded by an adaptive range coder.

A file is a run of segments. Each holds whole documents: a table of their ids and lengths, the
token ids that occur (by falling frequency), and the coded blocks. Blocks are decoded by
themselves and carry a checksum, so damage is found before anything is decoded from it.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kabuledger.llm.idcoder import BLOCK_IDS, decode_blocks, encode_blocks
from kabuledger.llm.texts import dictionary, open_folder, slices, stored, word_table

#: Token ids from which on a segment ends, with the text at hand.
SEGMENT_IDS = 2048 * BLOCK_IDS

#: A segment starts with this, then come the bytes of its document table, its ids, distinct ids, ids per block and blocks.
_HEAD = struct.Struct("<4sQQQQQ")
_MAGIC = b"IDS1"

#: Bytes of text whose words are looked up together.
TEXT_BYTES = 4 << 20

#: Words whose ids a task remembers, and their bytes.
KNOWN_WORDS, KNOWN_BYTES = 1_200_000, 32 << 20

#: What each byte is: 0 a letter, 1 white space, 2 a mark that may follow a word, 3 anything else.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]], _KIND[list(b" \t\n\r")], _KIND[list(b".,;:!?")] = 0, 1, 2
_CAPITAL = np.isin(np.arange(256), range(65, 91))

#: Words that most tokenizers only put in small letters, and the marks that may follow.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"([{_LETTERS}A-ZÀ-ÖØ-Þ]+)([!-&(-/:-@[-`{{-~]{{0,4}})")
_PROBES = [_LETTERS, _LETTERS[::-1], "TheQuickBrownFoxJumpsOverTheLazyDog", "Élève", "über"]


def plain_table(data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """As ``word_table``, but with plain words in small letters and the mark that ends one as a word of its own.

    Plain words are ASCII letters between white space, with one mark behind them at most.
    """
    kind = np.ones(len(data) + 2, np.uint8)
    kind[1:-1] = _KIND[data]
    edge = np.flatnonzero(kind)  # letters lie between two edges
    what = kind[edge]
    white, near = what == 1, np.diff(edge) == 1
    marked = np.zeros(len(edge), bool)
    marked[1:-1] = white[:-2] & ~near[:-1] & (what[1:-1] == 2) & near[1:] & white[2:]
    plain = white[:-1] & (white | marked)[1:]
    capital = np.flatnonzero(_CAPITAL[data])
    data = data.copy()
    data[capital[plain[np.searchsorted(edge, capital + 1) - 1]]] += 32
    first = np.flatnonzero(marked[:-1] | white[:-1] & ~(near & white[1:]))  # edges that a word begins at or behind
    starts = edge[first] + white[first]
    inside = data[kind[1:-1] != 1]
    return dictionary(inside, np.append(starts - np.cumsum(white)[first], len(inside))), starts - 1


class Encoder:
    """Token ids of whole texts.

    Tokenizers that drop white space and never look across it are asked once for each word, which gives the same ids; all
    others get every text whole. If probes show that a tokenizer cuts marks off plain words and puts these
    in small letters, its model is asked for such words directly.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()
        probe = " a  b's\n\tc 1 2 (d) \r\n"
        self.by_word = self.ids(probe) == [i for word in probe.split() for i in self.ids(word)]
        special = any(_PLAIN.fullmatch(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        cut = self.tokenizer.pre_tokenizer
        self.shown = {ord(c): "".join(part for part, _ in cut.pre_tokenize_str(c)) for c in _LETTERS} if cut else {}  # letters as the model has them
        self.plain = not special and all(self.cut_off(mark) is not None for mark in ("", *".,;:!?"))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def plain_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.lower().translate(self.shown))]

    def cut_off(self, marks: str) -> list[int] | None:
        """The ids of marks behind a plain word, or None if a probe shows that they change the word's ids."""
        if marks not in self.marks:
            ids = self.ids(marks)
            self.marks[marks] = ids if all(self.ids(w + marks) == self.plain_ids(w) + ids for w in _PROBES) else None
        return self.marks[marks]

    def of_word(self, word: str) -> list[int]:
        if self.plain:
            if word.isascii() and word.isalpha():
                return self.plain_ids(word)
            if (plain := _PLAIN.fullmatch(word)) and (marks := self.cut_off(plain[2])) is not None:
                return self.plain_ids(plain[1]) + marks
        return self.ids(word)

    def forget(self) -> None:
        """Start with no known marks and words: the words' places, the ids of all in a row, and where each word's end."""
        self.marks: dict[str, list[int] | None] = {}
        self.known, self.pool, self.ends, self.bytes = {}, array("I"), array("q", [0]), 0

    def places(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among the known ones, which new words join."""
        if len(self.known) > KNOWN_WORDS or self.bytes > KNOWN_BYTES:
            self.forget()
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [words[i] for i in unknown.tolist()]
            joined, first = b"\n".join(new), len(self.known)
            for word in joined.decode().split("\n"):
                self.pool.extend(self.of_word(word))
                self.ends.append(len(self.pool))
            self.known.update(zip(new, range(first, first + len(new))))
            self.bytes += len(joined)
            places[unknown] = np.arange(first, first + len(new))
        return places

    def __call__(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id``, and how many each has."""
        if not self.by_word:
            each = [self.ids(t.decode()) + [end_id] for t in texts]
            return np.concatenate([np.array(e, np.uint32) for e in each]), np.array([len(e) for e in each])
        data, until = np.frombuffer(b"\n".join(texts), np.uint8), np.cumsum([len(t) + 1 for t in texts])
        words, starts = plain_table(data) if self.plain else word_table(data, _KIND[data] != 1)
        place = self.places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        pool, bounds = np.frombuffer(self.pool, np.uint32), np.frombuffer(self.ends, np.int64)
        begin = bounds[place]
        size = bounds[place + 1] - begin
        ends = np.cumsum(size)
        ids = pool[np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        upto = np.append(0, ends)[np.searchsorted(starts, until)]  # ids up to the end of each text
        return np.insert(ids, upto, end_id), np.diff(upto, prepend=0) + 1


@cache
def _encoder(path: str) -> Encoder:
    """One for each Python worker, which serves many tasks."""
    return Encoder(path)


def pack_segment(documents: pa.RecordBatch, ids: np.ndarray) -> bytes:
    """One segment: ``documents`` has a row ``(doc_id, n_tokens)`` for each document, ``ids`` all their token ids."""
    coded = pa.array(ids).dictionary_encode()
    seen, at = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.lexsort([seen, -np.bincount(at, minlength=len(seen))])
    rank = np.empty(len(seen), np.int64)
    rank[order] = np.arange(len(seen))
    length = min(BLOCK_IDS, len(ids))
    ranks = np.append(rank[at], np.zeros(-len(ids) % length, np.int64)).reshape(-1, length)
    blocks = encode_blocks(ranks, len(seen))
    table = documents.schema.serialize().to_pybytes() + documents.serialize().to_pybytes()
    marks = np.array([(len(b), zlib.crc32(b)) for b in blocks], "<u4")
    return b"".join([_HEAD.pack(_MAGIC, len(table), len(ids), len(seen), length, len(blocks)), table, seen[order].astype("<u4").tobytes(), marks.tobytes(), *blocks])


def read_segments(stream) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """``documents`` and ``ids`` of each segment of an open file, as they were packed."""
    def take(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size:
            raise ValueError("the file ends within a segment")
        return data

    while head := stream.read(_HEAD.size):
        magic, table_bytes, n, distinct, length, blocks = _HEAD.unpack(head)
        if magic != _MAGIC:
            raise ValueError("not a segment of token ids")
        table = pa.py_buffer(take(table_bytes))
        with pa.ipc.open_stream(pa.BufferReader(table)) as reader:
            documents = reader.read_next_batch()
        frequent, marks = np.frombuffer(take(4 * distinct), "<u4"), np.frombuffer(take(8 * blocks), "<u4").reshape(-1, 2)
        coded = [take(int(size)) for size in marks[:, 0]]
        if any(zlib.crc32(b) != check for b, check in zip(coded, marks[:, 1])):
            raise ValueError("a block does not have its checksum")
        yield documents, frequent[decode_blocks(coded, length, distinct).ravel()[:n]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every document's token ids, each followed by ``end_id``; returns ``(part, path, n_documents, n_tokens)`` per file.

    Documents lie in ascending order of ``doc_id`` through the files in order of ``part``, null first. Rows that repeat
    an id are all written, next to each other and in a fixed order. Null texts count as empty. ``tokenizer`` is
    the path of a ``tokenizers`` file that every executor can read. Only listed files belong
    to the result: a repeated task leaves a file under another name.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, held, count = _encoder(tokenizer), None, [], np.zeros(2, np.int64)

        def flush() -> None:
            names, lengths, ids = zip(*held)
            table = pa.record_batch([pa.concat_arrays(names), pa.array(np.concatenate(lengths))], ["doc_id", "n_tokens"])
            out.write(pack_segment(table, np.concatenate(ids)))
            count[:] += table.num_rows, sum(map(len, ids))
            held.clear()

        for part in (part for batch in batches for part in slices(batch, 1, TEXT_BYTES)):
            if out is None:
                files, top = open_folder(folder)
                files.create_dir(top, recursive=True)
                path = f"{uuid.uuid4().hex}.ids"
                out = files.open_output_stream(f"{top}/{path}", compression=None)
            ids, lengths = encode(part.column(1).to_pylist(), end_id)
            held.append((part.column(0), lengths, ids))
            if sum(len(h[2]) for h in held) >= SEGMENT_IDS:
                flush()
        if out is not None:
            if held:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [f"{folder}/{path}"], "n_documents": count[:1], "n_tokens": count[1:]})

    return stored(ordered.select("doc_id", "text").mapInArrow(write, "part int, path string, n_documents bigint, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame, id_type: str = "bigint", ids: bool = True) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (token ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.

    A damaged file stops the read.
    """
    listed = files.orderBy("part").collect()  # one row per file
    starts = [0, *accumulate(r["n_tokens"] for r in listed)]
    spark = files.sparkSession
    places = spark.createDataFrame([(r["path"], start) for r, start in zip(listed, starts)], "path string, start bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))):
            folder, _, name = path.rpartition("/")
            source, top = open_folder(folder)
            with source.open_input_stream(f"{top}/{name}", compression=None) as stream:
                for documents, tokens in read_segments(stream):
                    ends = np.cumsum(documents.column(1).to_numpy())
                    begins = np.append(0, ends[:-1])
                    data = memoryview(tokens.astype("<u4")).cast("B")
                    sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                    columns = [documents.column(0), pa.array(start + begins), documents.column(1), pa.array(sums, pa.int64())]
                    if ids:
                        columns.append(pa.LargeListArray.from_arrays(np.append(begins, ends[-1:]), tokens.astype(np.int64)).cast(pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
                    start += int(ends[-1])

    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * ids
    return places.repartition(max(1, len(listed)), "path").mapInArrow(read, schema)
