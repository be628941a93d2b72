"""Cut every passage of ``LENGTH`` bytes that occurs before, anywhere in the corpus.

Suffix arrays find repeated passages exactly but hold all their text, so the corpus is first parted
into independent shards. Each window of ``LENGTH`` bytes is named after the first of its least-hashed
``GRAM`` bytes. Equal windows have equal names, and neighbouring windows mostly have theirs from the
same place and form a run. No window occurs twice in a run.

1. Runs go to tasks by name. Of runs with equal text, the first one stays and the others are
   repeats altogether. Names with one run left are done.
2. The text of what remains, different runs of one name, is fetched, and a suffix array over each
   shard of names finds the windows that begin earlier in another run.
3. The windows found are joined to spans for each document, and the spans are cut.

"Before" means in a document with a smaller id, or earlier in the same one. Windows are judged on
the original texts, whatever is cut.

A passage in very many documents stays cheap: each task of step 1 first drops its own repeats, so
one row for each task is exchanged. Step 2 sees every different run once.

Defined results: texts are UTF-8 bytes, so a cut may split a character and ``kept`` is binary. A null
or empty text has no windows. Ids may be of any type that can be sorted, and rows without one come last. Each row
is a document of its own, so of repeated rows one keeps its text; which comes first among rows with one id is
open. Columns that are added replace those of the same name. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from courtside.llm.common import stored
from courtside.llm.suffix_array import repeats_earlier
from courtside.llm.text import EXACT, SLICE_BYTES, RangeHash, text_slices, whole_groups

LENGTH, GRAM = 100, 16
_PLACE = np.uint64((1 << 31) - 1)
_RUN = "name long, content long, doc long, start int, windows int, again boolean"


def _runs(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> list[np.ndarray]:
    """The runs of all windows of some texts, as columns; ``again`` marks repeats among them."""
    sizes = np.diff(bounds) - LENGTH + 1
    if len(data) < LENGTH:
        return [np.zeros(0, np.int64)] * 6
    hashes = RangeHash(EXACT[data])
    grams = hashes.windows(GRAM)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    covered, wanted = 1, LENGTH - GRAM + 1
    while covered < wanted:  # the least of `covered` grams, by the first of them
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = least & _PLACE

    edge = np.ones(len(place) + 1, bool)
    np.not_equal(place[1:], place[:-1], out=edge[1:-1])
    edge[bounds[:-1].clip(max=len(place))] = True
    edge[(bounds[:-1] + sizes.clip(min=0)).clip(max=len(place))] = True
    at = np.flatnonzero(edge)
    first, last = at[:-1], at[1:]
    owner = np.searchsorted(bounds, first, side="right") - 1
    inside = first < bounds[owner] + sizes[owner]
    first, last, owner = first[inside], last[inside], owner[inside]

    content, start = hashes(first, last + LENGTH - 1), first - bounds[owner]
    order = np.lexsort((start, docs[owner], content))
    again = np.zeros(len(first), bool)
    again[order[1:]] = content[order[1:]] == content[order[:-1]]
    return [grams[place[first].astype(np.int64)].view(np.int64), content.view(np.int64), docs[owner], start,
            last - first, again]


def _batch(columns: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)],
                                      schema=schema)


_RUN_ARROW = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()),
                        ("windows", pa.int32()), ("again", pa.bool_())])
_SPAN_ARROW = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, row = batch.column(0).to_numpy(), 0
        for data, bounds in text_slices(batch.column(1)):
            yield _batch(_runs(data, bounds, docs[row:row + len(bounds) - 1]), _RUN_ARROW)
            row += len(bounds) - 1


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs whose text occurs before; drop those that are alone with their name."""
    for table in whole_groups(batches, "name", 1 << 20):
        name, content, doc, start, windows, again = (table[c].to_numpy() for c in _RUN_ARROW.names)
        order = np.lexsort((start, doc, content, name, again))
        name, content, doc, start, windows, again = (
            x[order] for x in (name, content, doc, start, windows, again))
        new_name = np.append(True, (name[1:] != name[:-1]) | (again[1:] != again[:-1]))
        new_text = new_name | np.append(True, content[1:] != content[:-1])
        groups = np.cumsum(new_name) - 1
        texts = np.bincount(groups, weights=new_text)[groups]
        keep = again | ~new_text | (texts > 1)
        yield _batch([x[keep] for x in (name, content, doc, start, windows, again | ~new_text)], _RUN_ARROW)


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that begin earlier in another run of their name, as runs."""
    for table in whole_groups(batches, "name", SLICE_BYTES):
        windows = table["windows"].to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8)
        piece = np.cumsum(windows + LENGTH - 1) - windows - LENGTH + 1
        owner = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = np.flatnonzero(repeats_earlier(data, piece[owner] + offset, LENGTH))
        owner, offset = owner[found], offset[found]
        new = np.append(True, (np.diff(found) != 1) | (np.diff(owner) != 0))[:len(found)]
        first = np.flatnonzero(new)
        yield _batch([table["doc"].to_numpy()[owner[first]], table["start"].to_numpy()[owner[first]] + offset[first],
                      np.diff(np.append(first, len(found)))], _SPAN_ARROW)


def in_order(docs: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` with ``_doc``, a whole number of each row's own, in order of ``doc_id``.

    Whole-number ids that don't repeat are used as they are. Otherwise the rows are saved and numbered.
    """
    if isinstance(docs.schema[doc_id].dataType, IntegralType):
        rows, ids = docs.agg(F.count("*"), F.count_distinct(F.col(doc_id))).first()
        if rows == ids:
            return docs.withColumn("_doc", F.col(doc_id).cast("long"))
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = [F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("_row")]
    order = (rows.select(*place).repartitionByRange("unnamed", "id", "_row").sortWithinPartitions("unnamed", "id", "_row")
             .select("_row", F.monotonically_increasing_id().alias("_doc")))
    return stored(rows.join(stored(order), "_row").select(*docs.columns, "_doc"))


def find_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` and ``spans``: where windows begin that occur before (``start``, ``windows``; bytes from 0).

    ``docs`` has a whole number ``_doc`` for each row that tells which comes before.
    """
    texts = docs.select(F.col("_doc").alias("doc"), F.col(text).cast("string").alias("text"))
    to = F.when(F.col("again"), F.xxhash64("doc", "start")).otherwise(F.col("name"))
    runs = stored(texts.mapInArrow(_all_runs, _RUN).repartition(to).sortWithinPartitions("name", "doc", "start")
                  .mapInArrow(_compare_runs, _RUN).drop("content"))

    wanted = (runs.where("NOT again").groupBy("doc")
              .agg(F.collect_list(F.struct("name", "start", "windows")).alias("runs")))

    def piece(run: Column) -> Column:
        data = F.substring(F.col("text").cast("binary"), run["start"] + 1, run["windows"] + LENGTH - 1)
        return F.struct(run["name"].alias("name"), run["start"].alias("start"), run["windows"].alias("windows"),
                        data.alias("piece"))

    pieces = (texts.join(wanted, "doc").select("doc", F.transform("runs", piece).alias("pieces"))
              .select("doc", F.explode("pieces").alias("x")).select("doc", "x.*"))
    spans = (pieces.repartition("name").sortWithinPartitions("name", "doc", "start")
             .mapInArrow(_compare_windows, "doc long, start int, windows int"))
    return (runs.where("again").select("doc", "start", "windows").unionByName(spans)
            .groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the bytes left), ``n_removed`` and ``n_spans`` (runs of bytes cut)."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.cast(pa.binary()).to_pylist(), spans, strict=True):
            value = value or b""
            edges = np.zeros(len(value) + 1, np.int32)
            if found.is_valid and value:
                start = found.values.field("start").to_numpy().clip(max=len(value))
                end = (start + found.values.field("windows").to_numpy() + LENGTH - 1).clip(max=len(value))
                edges = np.bincount(start, minlength=len(edges)) - np.bincount(end, minlength=len(edges))
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(value, np.uint8)[~gone].tobytes()
            out.append({"kept": kept, "n_removed": int(gone.sum()),
                        "n_spans": int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    docs = in_order(docs.select(*columns), doc_id)
    found = find_repeats(docs, text).withColumnsRenamed({"doc": "_doc", "spans": "_spans"})
    result = F.arrow_udf(cut, "struct<kept: binary, n_removed: long, n_spans: long>")
    return (docs.join(found, "_doc", "left")
            .withColumn("_cut", result(F.col(text).cast("string"), F.col("_spans"))).select(*columns, "_cut.*"))
