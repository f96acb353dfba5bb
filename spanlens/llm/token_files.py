"""Token ids in Arrow stream files of equal-length sequences with masks, and back."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spanlens.llm.worker import kept
from spanlens.session import checkpoint_dir, scratch_path, stored

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
CACHED_WORDS = 400_000


class WordEncoder(dict):
    """Packed 16-bit ids per word; asks the tokenizer only for new words.

    The tokenizer drops white space and lets no token cross it, so a text's ids are those of
    its words.  It lower-cases texts itself, after it has put letters and the marks on them
    together.  So only words of ASCII alone can be lower-cased first without a change.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        lower = word.lower() if word.isascii() else word
        if lower != word:
            self[word] = found = self[lower]
            return found
        if word.isalpha():
            ids = [token.id for token in self.tokenize(word.decode("ascii"))]
        elif word[-1] in b".,!?" and word[:-1].isalpha():
            self[word] = found = self[word[:-1]] + self[word[-1:]]
            return found
        else:
            text = word.decode("utf-8", "replace")
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, dtype="<u2").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text or "").encode("utf-8", "replace").split()
        return b"".join(map(self.__getitem__, words))


def _schema(length: int) -> pa.Schema:
    return pa.schema([pa.field("ids", pa.list_(pa.field("item", pa.uint16(), nullable=False), length)),
                      pa.field("mask", pa.list_(pa.field("item", pa.bool_(), nullable=False), length))])


class SequenceFile:
    """Writes a run of ids as record batches of fixed-size lists; the last one is padded.

    ``mask`` is true for ids and false for padding.
    """

    def __init__(self, sink, length: int):
        self.length = length
        self.writer = pa.ipc.new_stream(sink, _schema(length))
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= 2 * self.length * SEQUENCES_PER_BATCH:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (2 * self.length * SEQUENCES_PER_BATCH)
            for start in range(0, whole, 2 * self.length * SEQUENCES_PER_BATCH):
                self._write(data[start:start + 2 * self.length * SEQUENCES_PER_BATCH])
            self.waiting, self.size = [data[whole:]], len(data) - whole

    def _write(self, data: bytes) -> None:
        count = len(data) // 2
        rows = -(-count // self.length)
        ids = np.zeros(rows * self.length, dtype=np.uint16)
        ids[:count] = np.frombuffer(data, dtype="<u2")
        mask = np.arange(rows * self.length) < count
        schema = _schema(self.length)
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
             for values, field in zip((ids, mask), schema, strict=True)], schema=schema))

    def close(self) -> None:
        if self.size:
            self._write(b"".join(self.waiting))
        self.writer.close()


class SequenceReader:
    """Random access to a file of sequences; only the batches asked for are touched."""

    def __init__(self, source: pa.NativeFile):
        self.batches = list(pa.ipc.open_stream(source))
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else 1

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on; a view unless they span two batches."""
        per_batch = self.length * SEQUENCES_PER_BATCH
        parts = []
        while count:
            index, at = divmod(start, per_batch)
            flat = self.batches[index].column("ids").values.to_numpy(zero_copy_only=True)
            parts.append(flat[at:at + count])
            start += len(parts[-1])
            count -= len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint16), *parts])


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 1, length: int = SEQUENCE_LENGTH,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Write every text's ids, in ascending id order, and return the table of documents.

    Each task writes one Arrow stream file below ``folder`` (storage that all executors
    share): record batches of fixed-size lists ``ids`` and ``mask``.  Documents follow each
    other, each with ``end_id`` after it; only a file's last sequence is padded.  A file's
    name is new for each attempt, and the result names the files of those that succeeded, so
    a task that runs again does no harm.  The result has one row per document: ``file_order``,
    ``path``, ``doc_id``, ``at`` (first id's position in the file) and ``n_tokens``.

    A null text counts as empty and gives the end id alone.  Null ids come first; repeated
    rows stay.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(2, "little")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept(("token-files", definition.value), lambda: WordEncoder(definition.value))
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        path = f"{base}/{uuid.uuid4().hex}.arrows"
        at = 0
        with system.open_output_stream(path) as sink:
            target = SequenceFile(sink, length)
            for batch in batches:
                counts = []
                for text in batch["text"]:
                    ids = encoder.encode(text) + end
                    target.add(ids)
                    counts.append(len(ids) // 2)
                counts = np.array(counts, dtype=np.int64)
                starts = at + np.cumsum(counts) - counts
                at += int(counts.sum())
                yield pd.DataFrame({"file_order": batch["part"], "path": path, "id": batch["id"],
                                    "at": starts, "n_tokens": counts})
            target.close()

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    ordered = (texts.repartitionByRange("id").sortWithinPartitions("id")
               .withColumn("part", F.spark_partition_id()))
    return stored(ordered.mapInPandas(
        write, f"file_order int, path string, id {id_type}, at long, n_tokens long"),
        "token-files-documents").withColumnRenamed("id", id_column)


def read_token_files(written: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Read documents back: ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    ``written`` is what ``write_token_files`` returned for ``folder``.  Each file's documents
    go to one task, which takes their ids from the mapped file without copying.  There are as
    many tasks as files, however few bytes the table of documents has.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        local = isinstance(system, fs.LocalFileSystem)
        path, source = None, None
        for batch in batches:
            sums = []
            for row in batch.itertuples():
                if row.path != path:
                    path = row.path
                    source = SequenceReader(pa.memory_map(path) if local else system.open_input_file(path))
                ids = source.ids(row.at, row.n_tokens)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pd.DataFrame({"id": batch["id"], "start": batch["before"] + batch["at"],
                                "n_tokens": batch["n_tokens"], "ids_crc32": np.array(sums, dtype=np.int64)})

    files = written.groupBy("file_order", "path").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    id_type = written.schema[id_column].dataType.simpleString()
    rows = (written.withColumnRenamed(id_column, "id").join(offsets, "path")
            .repartition(max(1, files.count()), "path").sortWithinPartitions("path", "at"))
    return rows.mapInPandas(
        read, f"id {id_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def token_file_round_trip(spark, root: str) -> DataFrame:
    """Write the ids of every text in ``documents`` to token files and read them back."""
    checkpoint_dir(spark)
    folder = scratch_path(spark, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read_token_files(written, folder)
