"""Token ids of a corpus in compact binary files.

Documents are put in ascending order of their ids, encoded by a tokenizer of the ``tokenizers``
library, closed with an end id, and packed by Simple-8b (see ``simple8b``). A file is a Parquet file
with a row for each run of documents of about 1 MB of text:

    part, run        place of the row in the corpus: by part, then run
    start            ids of the same part before this row
    doc_ids, counts  the documents and how many ids each has, end id included
    words, blocks, escapes   the packed ids of all of them, as little-endian 64-bit integers

Parquet keeps the writing safe on any storage: lost tasks run again, and files appear when complete.

Defined results: a null or empty text has just the end id. Rows with a null document id come first,
and rows with equal ids lie side by side. An empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm import simple8b
from courtside.llm.text import EXACT, FOLDED, SLICE_BYTES, SPACED, RangeHash, byte_class, text_slices

_FILE = ("part int, run int, start long, doc_ids array<long>, counts array<long>, "
         "words binary, blocks binary, escapes binary")
_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
_MARKS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: Words whose ids a Python worker remembers, at about 200 bytes each.
_REMEMBERED = 400_000

#: Letters below this one have a one-letter lower case and nothing to compose.
_PLAIN_BELOW = "\u0100"
#: How byte-level tokenizers write bytes: printable ones as themselves, the others from 256 on in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}

Encoder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.uint32, int(counts.sum())), counts


def _load(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def text_encoder(path: str) -> Encoder:
    """Encode whole texts, for any tokenizer."""
    tokenizer = _load(path)

    def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return _flat([tokenizer.encode(t, add_special_tokens=False).ids for t in texts])
    return encode


def word_encoder(path: str) -> Encoder:
    """Encode each distinct word once, for byte-level tokenizers that drop white space and letter case.

    Such a tokenizer never joins what white space parts, nor a letter and the punctuation after it,
    so a text's ids are those of its words in a row. Texts in which special tokens may occur keep
    their words whole, as these tokens hold letters and punctuation. Words of common Latin letters alone
    go straight to the tokenizer's model, since nothing before it would cut or compose them.
    """
    tokenizer = _load(path)
    model = tokenizer.model
    places: dict[int, int] = {}
    ids, counts = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)
    starts = np.zeros(1 << 18, np.int64)
    used = 0

    def remember(keys: list[int], words: list[str]) -> None:
        nonlocal ids, counts, starts, used
        plain = [w.isalpha() and max(w) < _PLAIN_BELOW for w in words]
        others = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p],
                                                  add_special_tokens=False))
        flat, sizes = _flat([[t.id for t in model.tokenize(w.lower().encode().decode("latin-1").translate(_BYTE_SYMBOLS))] if p else next(others).ids
                             for w, p in zip(words, plain, strict=True)])
        while used + len(flat) > len(ids):
            ids = np.concatenate([ids, np.zeros_like(ids)])
        while len(places) + len(keys) > len(counts):
            counts, starts = (np.concatenate([x, np.zeros_like(x)]) for x in (counts, starts))
        at = slice(len(places), len(places) + len(keys))
        counts[at], starts[at] = sizes, used + np.cumsum(sizes) - sizes
        ids[used:used + len(flat)] = flat
        used += len(flat)
        places.update(zip(keys, range(at.start, at.stop), strict=True))

    def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonlocal used
        if len(places) > _REMEMBERED:
            places.clear()
            used = 0
        special = b"<|" in data.tobytes()
        filled = SPACED[data].view(bool)
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(filled[1:], filled[:-1], out=edge[1:-1])
        if not special:
            edge[1:-1] |= (_LETTERS[data[:-1]] & _MARKS[data[1:]]).view(bool)
        edge[bounds] = True
        at = np.flatnonzero(edge)
        keep = filled[at[:-1]] if len(data) else np.zeros(0, bool)
        first, last = at[:-1][keep], at[1:][keep]
        codes, distinct = pd.factorize(RangeHash((EXACT if special else FOLDED)[data])(first, last))
        keys = (distinct ^ np.uint64(special)).tolist()
        word = np.fromiter(map(places.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(word < 0)
        if len(missing):
            word[missing] = len(places) + np.arange(len(missing))
            sample = np.zeros(len(keys), np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            remember([keys[i] for i in missing.tolist()], [raw[first[j]:last[j]].decode() for j in sample[missing].tolist()])
        word = word[codes]
        sizes = counts[word]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(starts[word] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        per_text = np.diff(np.concatenate([[0], ends])[np.searchsorted(first, bounds)])
        return flat, per_text
    return encode


_encoders: dict[tuple[Callable, str], Encoder] = {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", encoder: Callable[[str], Encoder] = text_encoder) -> None:
    """Write the ids of every text of ``docs`` to the new folder ``folder``.

    ``tokenizer`` is the path of the tokenizer's JSON file on every machine.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (encoder, tokenizer) not in _encoders:  # a Python worker keeps it for later tasks
            _encoders[encoder, tokenizer] = encoder(tokenizer)
        part, run, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            row = 0
            for data, bounds in text_slices(batch.column(1), SLICE_BYTES // 2):
                ids, counts = _encoders[encoder, tokenizer](data, bounds)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                packed = simple8b.pack(ids.astype(np.uint64))
                columns = [part, run, start, batch.column(0)[row:row + len(counts)].to_pylist(), counts + 1,
                           *(x.astype("<u8").tobytes() for x in packed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], t) for c, t in zip(columns, [
                        pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                        pa.binary(), pa.binary(), pa.binary()], strict=True)],
                    ["part", "run", "start", "doc_ids", "counts", "words", "blocks", "escapes"])
                row, run, start = row + len(counts), run + 1, start + len(ids)

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    (rows.repartitionByRange(*rows.columns[:1]).sortWithinPartitions(*rows.columns)
     .mapInArrow(encode, _FILE).write.option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is over the ids as little-endian unsigned 32-bit integers. Without ``with_ids``
    the ids themselves are left out.
    """
    files = spark.read.schema(_FILE).parquet(folder)
    length = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    sums = files.groupBy("part").agg(F.sum(length).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    files = files.join(F.broadcast(sums.select("part", before.alias("before"))), "part")  # a row for each part

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ids = simple8b.unpack(*(np.frombuffer(row[c], "<u8") for c in ("words",)),
                                      np.frombuffer(row["blocks"], "<u8").astype(np.int64),
                                      np.frombuffer(row["escapes"], "<u8"), int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["start"] + ends - counts),
                           pa.array(counts), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                            pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return files.mapInArrow(decode, schema)
