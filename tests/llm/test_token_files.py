"""Token files against the tokenizers library on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spanlens.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files

ODD = [None, "", " ", "Hello, World!", "it's don't", "ÉTÉ Straße İstanbul ΣΑΣ", "...", "a.b,c!", "12 345",
       "<|endoftext|> as text", "é İ ́x", "\x1cfoo\x1d \x85 bar　baz", "漢字 😀😀", "x" * 3000,
       "J\u030c H\u0331 T\u0308 W\u030a Y\u030a x J\u030cab", "\u01f0 j\u030c", "hello." * 4, "end?!", "A\tB\nC\x0bD\x0cE\rF"]


def library_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_give_back_the_librarys_ids(spark, tmp_path):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("abc DE.,'é1\n", k=rng.randint(0, 400))) for _ in range(80)]
    rows = [(3 * i, t, 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int").repartition(5)
    folder = f"file://{tmp_path}/ids"
    written = write_token_files(docs, folder, length=16)
    got = sorted(read_token_files(written, folder).collect())
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*library_ids(text), 1], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected
    for row in written.select("path").distinct().collect():
        for batch in pa.ipc.open_stream(pa.memory_map(row.path)):
            assert batch.schema.field("ids").type.list_size == 16


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "none")], "doc_id long, text string")
    folder = f"file://{tmp_path}/ids"
    got = read_token_files(write_token_files(docs, folder), folder).collect()
    assert sorted((r.doc_id or 0, r.start) for r in got) == [(0, 0), (1, 2), (1, 4)]
    assert read_token_files(write_token_files(docs.limit(0), folder), folder).count() == 0
