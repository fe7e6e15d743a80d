"""Token ids in Arrow files of equal-length sequences, open to zero-copy random access."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm.common import materialise

END_ID = 0
SEQUENCES_PER_BATCH = 256
INDEX = "path string, part int, doc_id long, first long, n_tokens long"


def file_schema(length: int, ids: np.dtype) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(ids), length)), ("mask", pa.list_(pa.bool_(), length))])


def id_type(vocabulary_size: int) -> np.dtype:
    """Two bytes a token where all ids fit, else four."""
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.uint32)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path there; Spark's s3a addresses are plain s3 ones here."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Encoder:
    """Encodes whole texts, looking up pieces that it has met before.

    A byte-level tokenizer without a normalizer never joins a word with the space or word behind it, so texts that hold no
    white space but blanks and line feeds, and no added token, are cut there and each distinct piece is encoded once. Other
    texts and tokenizers are encoded in one go, with the same ids.

    A piece is a word with the line feed before it, a word alone, which stands for a blank and the word, or white space
    that has more of it behind it or ends the text.
    """

    PIECES = re.compile(r"\n?[^ \n]+|[ \n]+(?=[ \n]|\Z)")
    LONG_SPACE = ("  ", " \n", "\n ", "\n\n")
    OTHER_SPACE = re.compile(r"[^\S \n]")
    #: Pieces are forgotten beyond so many, about 200 MB.
    KNOWN_PIECES = 1_000_000
    #: Texts of together so many characters have their new pieces encoded in one go.
    CHARS_AT_ONCE = 100_000

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids = id_type(self.tokenizer.get_vocab_size())
        cut = settings.get("pre_tokenizer") or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        self.by_piece = plain and not settings.get("normalizer") and len(self.tokenizer.encode("\n").ids) == 1
        self.added = [t["content"] for t in settings.get("added_tokens", [])]
        self.end = self.ids.type(END_ID).tobytes()
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, self.ids).tobytes() for c in coded]

    def _cut(self, text: str) -> list[str] | None:
        """The pieces of a text, the first word with a line feed before it, or None if it is encoded in one go."""
        if not self.by_piece or self.OTHER_SPACE.search(text) or any(t in text for t in self.added):
            return None
        if text and text[0] not in " \n":
            text = "\n" + text
        if text[-1:] in ("", " ", "\n") or any(s in text for s in self.LONG_SPACE):
            return self.PIECES.findall(text)
        return text.replace("\n", " \n").split(" ")[1:]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in one go, words as lines of one text; the id of a line feed tells where each one ends."""
        spaces = [p for p in pieces if p.isspace()]
        feed, *coded_spaces = self._encode(["\n", *spaces])
        self.known.update(zip(spaces, coded_spaces))
        words = [p for p in pieces if not p.isspace()]
        if words:
            (coded,) = self._encode(["\n".join([p[1:] if p[0] == "\n" else " " + p for p in words])])
            ends = np.flatnonzero(np.frombuffer(coded, self.ids) == np.frombuffer(feed, self.ids)) * self.ids.itemsize
            starts = [0, *(ends + self.ids.itemsize).tolist()]
            for word, a, b in zip(words, starts, [*ends.tolist(), len(coded)]):
                self.known[word] = feed + coded[a:b] if word[0] == "\n" else coded[a:b]

    def _encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self._cut(text) for text in texts]
        if len(self.known) > self.KNOWN_PIECES:
            self.known.clear()
        new = set().union(*[set(pieces).difference(self.known) for pieces in cut if pieces])
        if new:
            self._learn(new)
        for text, pieces in zip(texts, cut):
            if pieces is None:
                coded = self._encode([text])[0]
            else:
                coded = b"".join(map(self.known.__getitem__, pieces))
                if text and text[0] not in " \n":
                    coded = coded[self.ids.itemsize :]  # the line feed that was put before the first word
            yield np.frombuffer(coded + self.end, self.ids)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text and the end id."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= self.CHARS_AT_ONCE:
                yield from self._encode_together(waiting)
                waiting, size = [], 0
        yield from self._encode_together(waiting)

    def __call__(self, text: str) -> np.ndarray:
        """The ids of one text and the end id."""
        return next(self.encode_all([text]))


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so later tasks know the pieces of earlier ones."""
    return Encoder(tokenizer_json)


class SequenceWriter:
    """Packs ids into sequences of one length and writes them in batches of bounded size."""

    def __init__(self, sink, length: int, ids: np.dtype):
        self.length, self.waiting, self.n_waiting = length, [], 0
        self.ids, self.schema = ids, file_schema(length, ids)
        self.writer = ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.n_waiting >= size:
            joined = np.concatenate(self.waiting)
            end = len(joined) // size * size
            for at in range(0, end, size):
                self._write(joined[at : at + size])
            self.waiting, self.n_waiting = [joined[end:]], len(joined) - end

    def _write(self, ids: np.ndarray) -> None:
        rest = -len(ids) % self.length
        mask = np.repeat([True, False], [len(ids), rest])
        columns = [np.append(ids, np.zeros(rest, self.ids)), mask]
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in columns]
        self.writer.write_batch(pa.record_batch(arrays, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.writer.close()


class SequenceReader:
    """Random access to the ids of one file; batches are read only where they are asked for.

    A local or mounted file is mapped into memory, so its ids are used where they lie.
    """

    def __init__(self, uri: str):
        system, path = open_folder(uri)
        mapped = isinstance(system, fs.LocalFileSystem)
        self.file = ipc.open_file(pa.memory_map(path) if mapped else system.open_input_file(path))
        self.length = self.file.schema.field("input_ids").type.list_size
        self.at, self.ids = -1, None

    def ids_between(self, start: int, end: int) -> np.ndarray:
        size = self.length * SEQUENCES_PER_BATCH
        parts = []
        for batch in range(start // size, -(-end // size)):
            if batch != self.at:
                self.at, self.ids = batch, self.file.get_batch(batch).column("input_ids").flatten().to_numpy()
            parts.append(self.ids[max(0, start - batch * size) : end - batch * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, length: int = 2048) -> DataFrame:
    """Write all documents in ascending doc_id order and return the index of the files.

    The index has a row per document: path, part (the order of the files), doc_id, first (its place in the file) and
    n_tokens with the end id. A task that runs again writes a file of a new name, and only files in the index count.
    Null texts are empty and have the end id alone; documents of one doc_id are ordered by text, a null doc_id is first.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder_of(model.value)
        target, base = open_folder(folder)
        target.create_dir(base, recursive=True)
        name, at = f"{uuid.uuid4().hex}.arrow", 0
        with target.open_output_stream(f"{base}/{name}") as sink:
            writer = SequenceWriter(sink, length, encode.ids)
            for batch in batches:
                sizes = []
                for ids in encode.encode_all(text or "" for text in batch["text"]):
                    writer.add(ids)
                    sizes.append(len(ids))
                firsts = at + np.cumsum([0, *sizes])
                at = int(firsts[-1])
                index = {"path": f"{folder}/{name}", "part": batch["part"], "doc_id": batch["doc_id"].astype("Int64")}
                yield pd.DataFrame(index | {"first": firsts[:-1], "n_tokens": sizes})
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialise(ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInPandas(write, INDEX))


def read_token_files(index: DataFrame) -> DataFrame:
    """doc_id, start among all ids, n_tokens and ids_crc32 of each document, from the files of the index."""
    # One row per file, so this stays small however many documents there are.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    offsets = dict(zip((x.part for x in files), np.cumsum([0, *(x.n for x in files)]).tolist()))
    shared = index.sparkSession.sparkContext.broadcast(offsets)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = reader = None
        for batch in batches:
            sums = []
            for row in batch.itertuples():
                if row.path != path:
                    path, reader = row.path, SequenceReader(row.path)
                ids = reader.ids_between(row.first, row.first + row.n_tokens)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            starts = batch["first"] + batch["part"].map(shared.value)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "start": starts, "n_tokens": batch["n_tokens"], "ids_crc32": sums})

    return index.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
