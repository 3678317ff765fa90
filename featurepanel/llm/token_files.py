"""Store tokenised text as Arrow files that trainers can read at random.

Documents are laid end to end in the order of their ids and cut into sequences of
equal length.  A file is in Arrow's file format, uncompressed; each of its record
batches holds the same number of sequences as fixed-size lists: ``ids``, ``mask``
(false for the padding after the last token of a file), and ``documents``, which
tells what begins in a sequence and where.  A reader can map the file into
memory and take any sequence without copying or parsing what lies before it.

Each task writes one file under a name of its own and reports it; the list of
files is written by Spark.  What a lost or repeated task leaves behind is not
listed, and so never read.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.models import Model

_FILES = "part int, file string, tokens long, sequences long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
# Before a blank that a word follows, byte-level tokenizers always cut.
_CUT = re.compile(r"(?= [!-~\w])")
# All places where they cut.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_START = pa.struct([("doc_id", pa.int64()), ("at", pa.int32())])


def _byte_letters() -> list[str]:
    """The letters by which byte-level vocabularies spell bytes: printable
    Latin-1 characters stand for themselves, the others for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class _Places(dict):
    """Numbers what is looked up, in order; the end of a text (None) is 0."""

    def __init__(self) -> None:
        super().__init__({None: 0})
        self.new: list[str | tuple[str]] = []

    def __missing__(self, word: str | tuple[str]) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class _Parts(dict):
    """The ids of what a text is cut into, encoded when first looked up."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, part: str) -> tuple[int, ...]:
        spelled = "".join([self.letters[byte] for byte in part.encode()])
        self[part] = ids = tuple([token.id for token in self.model.tokenize(spelled)])
        return ids


class Encoder:
    """Encodes texts as a ``tokenizers`` definition does, with an end token
    after each.

    Byte-level tokenizers see a text as a row of words, so each different word
    is encoded once and kept.  Texts that contain an added token, and all texts
    for other kinds of tokenizers, are encoded as a whole.
    """

    def __init__(self, definition: str, end_id: int, most: int = 1 << 22) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        plan = json.loads(definition)
        splitter = plan.get("pre_tokenizer") or {}
        self.by_word = (
            plan.get("normalizer") is None
            and (splitter.get("type"), splitter.get("use_regex", True), splitter.get("add_prefix_space")) == ("ByteLevel", True, False)
            and not plan.get("truncation")
            and not plan.get("padding")
        )
        self.added = [token["content"] for token in plan.get("added_tokens", [])]
        self.end_id, self.most = end_id, most
        # The smaller of two types if it holds the whole vocabulary.
        self.id_type = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.parts = _Parts(self.tokenizer.model)
        self.ids, self.lengths = np.array([self.end_id], dtype=self.id_type), np.array([1])

    def _learn(self, words: list[str | tuple[str]]) -> None:
        ids: list[int] = []
        ends = [0]
        for word in words:
            if isinstance(word, tuple):
                ids += self.tokenizer.encode(word[0], add_special_tokens=False).ids
            else:
                for part in _SPLIT.findall(word):
                    ids += self.parts[part]
            ends.append(len(ids))
        self.ids = np.concatenate([self.ids, np.array(ids, dtype=self.id_type)])
        self.lengths = np.concatenate([self.lengths, np.diff(ends)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        if len(self.ids) > self.most:
            self._forget()
        words: list[str | tuple[str] | None] = []
        ends = []
        for text in texts:
            text = text or ""
            words += _CUT.split(text) if self.by_word and not any(a in text for a in self.added) else [(text,)]
            words.append(None)
            ends.append(len(words))
        codes = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            self._learn(self.places.new)
            self.places.new = []
        lengths = self.lengths[codes]
        first = np.cumsum(self.lengths) - self.lengths
        until = np.cumsum(lengths)
        ids = self.ids[np.repeat(first[codes] - until + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.diff(until[np.array(ends, dtype=np.int64) - 1], prepend=0)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> Encoder:
    """The encoder of this Python worker, which outlives a task and so keeps the
    words it knows."""
    return Encoder(definition, end_id)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/(?=[^/])", "file:///", path))
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), name


def _batch(ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, length: int) -> pa.RecordBatch:
    """Sequences from a run of ids; ``starts`` says where documents begin."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, dtype=ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    begun = pa.StructArray.from_arrays([doc_ids, pa.array(starts % length, pa.int32())], fields=list(_START))
    per_row = np.searchsorted(starts, np.arange(rows + 1) * length).astype(np.int32)
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "documents": pa.ListArray.from_arrays(per_row, begun),
    }
    return pa.RecordBatch.from_pydict(columns)


def _sequences(batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int, rows: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Record batches of ``rows`` sequences each, the last one shorter, and the
    number of tokens in them."""
    ids, starts, doc_ids = np.zeros(0, encoder.id_type), np.zeros(0, np.int64), pa.array([], pa.int64())
    whole = rows * length
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            found, lengths = encoder.encode(part.column("text").to_pylist())
            starts = np.concatenate([starts, len(ids) + np.cumsum(lengths) - lengths])
            ids, doc_ids = np.concatenate([ids, found]), pa.concat_arrays([doc_ids, part.column("doc_id")])
            done = 0
            while len(ids) - done >= whole:
                some = np.searchsorted(starts, done + whole)
                yield _batch(ids[done : done + whole], starts[:some] - done, doc_ids[:some], length), whole
                starts, doc_ids, done = starts[some:], doc_ids[some:], done + whole
            ids, starts = ids[done:], starts - done
    if len(ids):
        yield _batch(ids, starts, doc_ids, length), len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, length: int = 1024, end_id: int = 0, rows_per_batch: int = 1024) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them under
    ``path``, a new folder that all executors can reach.

    ``tokenizer`` is a definition file of the ``tokenizers`` library, read on the
    driver.  ``end_id`` follows each document.  Documents are in ascending order
    of doc_id, null ids first; rows with the same id stay separate, in a fixed
    order.  A null text counts as empty and has only its end token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
        store, folder = _place(path)
        tokens, rows, out, sink = 0, 0, None, None
        for batch, n in _sequences(batches, _encoder(definition, end_id), length, rows_per_batch):
            if out is None:
                store.create_dir(folder, recursive=True)
                sink = store.open_output_stream(f"{folder}/{name}")
                out = pa.ipc.new_file(sink, batch.schema)
            out.write_batch(batch)
            tokens, rows = tokens + n, rows + len(batch)
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "tokens": tokens, "sequences": rows}], pa.schema([("part", pa.int32()), ("file", pa.string()), ("tokens", pa.int64()), ("sequences", pa.int64())]))

    # The hash splits rows that share an id, and orders them.
    order = ["doc_id", "_order"]
    dealt = docs.select("doc_id", "text", F.xxhash64("text").alias("_order")).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.select("doc_id", "text").mapInArrow(write, _FILES).write.parquet(f"{path}/files")


class TokenFile:
    """The sequences of one file by number, as views of the file."""

    def __init__(self, path: str) -> None:
        store, name = _place(path)
        self.batches = pa.ipc.open_file(store.open_input_file(name))
        self.rows = self.batches.get_batch(0).num_rows

    def __len__(self) -> int:
        last = self.batches.num_record_batches - 1
        return last * self.rows + self.batches.get_batch(last).num_rows

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of a sequence."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch = self.batches.get_batch(number // self.rows)
        return tuple(batch.column(name)[number % self.rows].values for name in ("ids", "mask"))

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Id and tokens of each document, in order."""
        own, parts = None, []
        for at in range(self.batches.num_record_batches):
            batch = self.batches.get_batch(at)
            ids = batch.column("ids").flatten().to_numpy()
            ids = ids[: batch.column("mask").flatten().true_count]
            listed = batch.column("documents")
            begun = listed.flatten()
            row = np.repeat(np.arange(len(batch)), listed.value_lengths().to_numpy())
            starts = row * (len(batch.column("ids").flatten()) // len(batch)) + begun.field("at").to_numpy()
            before, *rest = np.split(ids, starts)
            parts.append(before)
            for doc_id, some in zip(begun.field("doc_id").to_pylist(), rest, strict=True):
                if sum(map(len, parts)):
                    yield own, np.concatenate(parts)
                own, parts = doc_id, [some]
        yield own, np.concatenate(parts)


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a written folder in order: part, file, tokens, sequences and
    ``start``, the number of tokens in all files before."""
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(_FILES).parquet(f"{path}/files")
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a written folder: doc_id, start (tokens before it),
    n_tokens and ids (unsigned 32-bit little-endian numbers)."""
    names = ["doc_id", "start", "n_tokens", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                at, rows = file["start"], []
                for doc_id, ids in TokenFile(f"{path}/{file['file']}").documents():
                    rows.append((doc_id, at, len(ids), ids.astype("<u4").tobytes()))
                    at += len(ids)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = token_files(spark, path)
    return files.repartition(max(1, files.count())).mapInArrow(read, _DOCUMENTS)
