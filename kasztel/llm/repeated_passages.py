"""Byte strings that documents repeat, found by prefix-free parsing.

A rolling hash parses every text: among the 64-byte strings inside a window of
200 bytes, the one with the smallest hash is the window's trigger. Neighbouring
windows with one trigger form a phrase. Equal windows have equal triggers at
equal distances, wherever they stand, so the parse needs no alignment.

The corpus is then reduced step by step, so that highly repetitive text costs
little:

* Phrases whose trigger occurs once have no repeated window and are dropped.
* Equal phrases become one entry of a dictionary, with the number of places
  that use it. Entries used twice or more are repeated as a whole.
* Only entries that share a trigger with a different entry need a look inside.
  Their suffixes (one for each window) are put in order by the hash of their
  first 200 bytes, as a suffix array cut at that length: equal ones become
  neighbours. The parse then carries the result to every place in the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasztel.llm.tables import sent_if_small, stored
from kasztel.llm.text_arrays import RangeHash, TextSlice, mixed, text_slices
from kasztel.session import shared_dir, ship_package

TRIGGER = 64
#: Entries of one trigger that a task orders by itself; those of more frequent triggers are ordered by a shuffle.
LOCAL_ENTRIES = 2000

SPANS = "array<struct<start: long, end: long>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def phrases(part: TextSlice, length: int) -> dict[str, np.ndarray]:
    """Parse the texts of a slice: the phrases with their first and last window.

    ``at`` is the trigger's place; places count from the text's start.
    """
    none = np.zeros(0, np.int64)
    if len(part.data) < length:
        return dict(text=none, at=none, first=none, last=none, trigger=none, phrase=none)
    hashed = RangeHash(part.data)
    places = np.arange(len(part.data) - TRIGGER + 1)
    triggers = hashed(places, places + TRIGGER)
    # The place in the low half finds the trigger, and of equal ones the first.
    ranked = (triggers >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    trigger_at = (_sliding_minimum(ranked, length - TRIGGER + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    windows = np.flatnonzero(text[: len(trigger_at)] == text[length - 1 :])
    at = trigger_at[windows]
    begins = np.ones(len(windows), bool)
    begins[1:] = (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)
    starts = np.flatnonzero(begins)
    first, last, at = windows[starts], windows[np.append(starts[1:], len(windows)) - 1] if len(starts) else none, at[starts]
    shape = ((at - first) * (length + 1) + last - first).astype(np.uint64)
    offset = part.offsets[text[first]]
    return dict(text=text[first], at=at - offset, first=first - offset, last=last - offset, trigger=triggers[at].view(np.int64), phrase=mixed(hashed(first, last + length) + mixed(shape)).view(np.int64))


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """All phrases of ``docs`` (id, text)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = phrases(part, length)
                ids = batch.column(0).take(pa.array(found.pop("text") + part.first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=["id", *found])

    return docs.mapInArrow(parse, f"id {docs.schema['id'].dataType.simpleString()}, at long, first long, last long, trigger long, phrase long")


def _suffixes(entries: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of dictionary entries: entry's row, window and hash."""
    texts = entries.column("text")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    sizes = np.array([len(t) for t in texts.to_pylist()], np.int64)
    n = sizes - length + 1
    row = np.repeat(np.arange(len(n)), n)
    window = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(np.cumsum(sizes) - sizes, n) + window
    return row, window, RangeHash(data)(start, start + length)


def _runs(row: np.ndarray, window: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring repeated windows; rows in order."""
    begins = np.ones(len(row), bool)
    begins[1:] = (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(row)) - 1 if len(starts) else starts
    return pa.RecordBatch.from_arrays([pa.array(phrase[row[starts]]), pa.array(window[starts]), pa.array(window[ends])], names=["phrase", "low", "high"])


def _order_in_tasks(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Order the suffixes of all entries of a trigger; triggers come one after another."""

    def repeated(entries: pa.Table) -> pa.RecordBatch:
        row, window, suffix = _suffixes(entries, length)
        order = np.argsort(suffix, kind="stable")
        same = suffix[order][1:] == suffix[order][:-1]
        found = entries.column("uses").to_numpy()[row] > 1
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        return _runs(row[found], window[found], entries.column("phrase").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            for first in range(0, len(batch), 4 * LOCAL_ENTRIES):
                new = pa.Table.from_batches([batch.slice(first, 4 * LOCAL_ENTRIES)])
                waiting = pa.concat_tables([waiting, new]) if waiting else new
                triggers = waiting.column("trigger").to_numpy()
                complete = int(np.searchsorted(triggers, triggers[-1])) if len(triggers) else 0
                if complete:
                    yield repeated(waiting.slice(0, complete))
                    waiting = waiting.slice(complete)
        if waiting:
            yield repeated(waiting)

    return run


def _order_by_shuffle(entries: DataFrame, length: int) -> DataFrame:
    """The same for entries of triggers too frequent for one task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), LOCAL_ENTRIES):
                some = batch.slice(first, LOCAL_ENTRIES)
                row, window, suffix = _suffixes(some, length)
                phrase, uses = some.column("phrase").to_numpy()[row], some.column("uses").to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(phrase), pa.array(window), pa.array(suffix.view(np.int64)), pa.array(uses)], names=["phrase", "low", "suffix", "uses"])

    suffixes = entries.select("phrase", "uses", "text").mapInArrow(cut, "phrase long, low long, suffix long, uses long")
    twice = suffixes.groupBy("suffix").agg(F.sum("uses").alias("uses")).where("uses > 1").select("suffix")
    return suffixes.join(twice, "suffix").select("phrase", "low", F.col("low").alias("high"))


def _repeats_in_entries(docs: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """Look into entries that share a trigger: ``phrase`` and runs of repeated windows."""
    by_doc = entries.groupBy(F.col("place.id").alias("_id")).agg(F.collect_list(F.struct("phrase", "trigger", "uses", "of_trigger", "place.first", "place.last")).alias("entries"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["phrase", "trigger", "uses", "of_trigger"]
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1), strict=True):
                data, found = text.as_py().encode(), found.as_py()
                yield pa.RecordBatch.from_arrays([*(pa.array([e[k] for e in found], pa.int64()) for k in names), pa.array([data[e["first"] : e["last"] + length] for e in found], pa.binary())], names=[*names, "text"])

    by_doc = stored(by_doc, "entries")
    # The ids alone are short, so only texts that are looked into get shuffled.
    chosen = docs.join(sent_if_small(by_doc.select("_id")), F.col("id") == F.col("_id"), "left_semi")
    texts = chosen.join(by_doc, F.col("id") == F.col("_id")).select("text", "entries")
    dictionary = stored(texts.mapInArrow(take, "phrase long, trigger long, uses long, of_trigger long, text binary"), "dictionary")
    few = dictionary.where(F.col("of_trigger") <= LOCAL_ENTRIES).repartition("trigger").sortWithinPartitions("trigger")
    runs = few.mapInArrow(_order_in_tasks(length), "phrase long, low long, high long")
    return runs.unionByName(_order_by_shuffle(dictionary.where(F.col("of_trigger") > LOCAL_ENTRIES), length))


def repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Byte ranges covered by a string of ``length`` bytes that occurs more than once.

    Returns ``id`` and ``spans`` (in order, neither overlapping nor touching)
    for each document that has any; ids must be unique. ``length`` is over 64.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    parsed = stored(_parse(texts, length), "parse")
    shared = stored(parsed.groupBy("trigger").count().where("count > 1").select("trigger"), "triggers")
    places = stored(parsed.join(sent_if_small(shared), "trigger"), "places")
    entries = places.groupBy("phrase").agg(F.count("*").alias("uses"), F.first("trigger").alias("trigger"), F.min(F.struct("id", "first", "last")).alias("place"))
    entries = stored(entries, "phrases")
    of_trigger = entries.groupBy("trigger").agg(F.count("*").alias("of_trigger")).where("of_trigger > 1")
    inside = stored(_repeats_in_entries(texts, entries.join(of_trigger, "trigger"), length), "runs")
    # An entry used more than once is repeated from its first window to its last.
    whole = entries.where("uses > 1").select("phrase", F.lit(0).cast("long").alias("low"), (F.col("place.last") - F.col("place.first")).alias("high"))
    runs = whole.unionByName(inside.join(whole.select("phrase"), "phrase", "left_anti"))
    spans = places.select("id", "first", "phrase").join(runs, "phrase").select("id", F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")).alias("span"))
    by_doc = spans.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column(1):
                out: list[dict] = []
                for span in spans.as_py():
                    if out and span["start"] <= out[-1]["end"]:
                        out[-1]["end"] = max(out[-1]["end"], span["end"])
                    else:
                        out.append(span)
                merged.append(out)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, batch.column(1).type)], names=["id", "spans"])

    return by_doc.mapInArrow(join, f"id {texts.schema['id'].dataType.simpleString()}, spans {SPANS}")


def _kept(text: str | None, spans: list[dict] | None) -> bytes:
    data, at, out = (text or "").encode(), 0, []
    for span in spans or []:
        out.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*out, data[at:]])


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    spans = stored(repeated_spans(docs, id_col=id_col, text_col=text_col, length=length), "spans")
    return docs.join(sent_if_small(spans.select(F.col("id").alias("_span_id"), F.col("spans").alias("_spans"))), F.col(id_col) == F.col("_span_id"), "left").drop("_span_id")


def with_repeats_measured(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """What removing all repeated strings does to every document.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256`` (of the remaining bytes), for each input row. A
    null text counts as empty.
    """
    found = _with_spans(docs.select(id_col, text_col), id_col, text_col, length)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text, spans = text.as_py(), spans.as_py() or []
                removed = sum(s["end"] - s["start"] for s in spans)
                kept = _kept(text, spans)
                rows.append((len(kept) + removed, removed, len(spans), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return found.select(id_col, text_col, "_spans").mapInArrow(measure, f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with all repeated strings cut out of the text.

    Rows and columns stay as they are. A character that a cut splits is dropped.
    """
    found = _with_spans(docs, id_col, text_col, length)
    cut = F.pandas_udf(_cut_texts, "string")
    return found.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(cut(F.col(text_col), F.to_json("_spans")))).select(docs.columns)


def _cut_texts(texts, spans):
    import json

    import pandas as pd

    return pd.Series([t if s is None else _kept(t, json.loads(s)).decode(errors="ignore") for t, s in zip(texts, spans, strict=True)], dtype=object)
