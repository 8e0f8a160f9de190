"""Removal of passages that occur earlier in the corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
where the longest previous factor (the longest match with an earlier start) of
some position reaches ``LENGTH``.  In suffix order, the candidates for that
match are the previous and the next suffix with a smaller position.  Suffixes
that agree on their first ``LENGTH`` bytes stand together in that order, by
position, so inside such a run the one before is the match looked for.

The suffix order of a whole corpus is never built in one place.  Each text marks
anchors: strings of ``GRAM`` bytes whose hash is the smallest in a neighbourhood,
so every string of ``LENGTH`` bytes contains one, chosen by its content alone.
Equal strings therefore meet at equal anchors, and each anchor's suffixes are
ordered on their own:

1.  Anchors travel with a hash of their surroundings.  Of equal surroundings the
    first stays and all later ones are removed as a whole.
2.  Only where one anchor has different surroundings are their bytes fetched and
    all strings around the anchor compared, in one place for up to ``CROWD``
    surroundings.
3.  A larger crowd is parted by more bytes than the anchor's: strings that start in
    one quarter of the places share a longer stretch, by which their surroundings
    meet.  Those alone with a stretch are done, later copies of all bytes of a
    quarter go at once, and what is still a crowd is quartered again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .corpus import cut, read_table, whole_groups
from .words import SLICE_BYTES, mix, slices, text_bytes

LENGTH = 100
GRAM = 24
CROWD = 2000  # surroundings of one anchor that are compared in one place

_BYTE = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
NO_ID = -(1 << 62)  # texts without a doc_id take a number below this from their hash
_TEXT_SHIFT = 32  # positions carry 31 bits of the text's hash above this bit, for texts that share a doc_id


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:n]


class _Prints:
    """Hashes of any stretch of a byte array, in constant time each."""

    def __init__(self, data: np.ndarray, up: np.ndarray, down: np.ndarray):
        self.total, self.down = np.zeros(len(data) + 1, np.uint64), down
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.total[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.down[start])


def _smallest(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(prints: _Prints, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in texts that lie one after another."""
    n, width = int(offsets[-1]), LENGTH - GRAM + 1
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - GRAM + 1)
    gram = prints.of(at, at + GRAM)
    none = np.uint64(2**64 - 1)
    for end in offsets[1:-1].tolist():  # grams do not reach into the next text
        gram[max(0, end - GRAM + 1):end] = none
    least = _smallest(gram, width)
    zeros = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero((_smallest(np.concatenate([zeros, least, zeros]), width, np.maximum) == gram) & (gram != none))
    return chosen, gram[chosen]


def _marked(docs: DataFrame) -> DataFrame:
    """doc, mark (of the text) and text of every row.

    None can be null, so joins of any kind read the same shuffled texts.
    """
    text = F.coalesce("text", F.lit(""))
    own = F.xxhash64(F.lit("doc"), text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(2 * NO_ID)
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), own).alias("doc"),
                       F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)).alias("mark"), text.alias("text"))


def _list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """anchor, around, doc, at; later copies inside a slice only leave the span to remove (at, stop)."""
    up, down = _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, 2**64), SLICE_BYTES)
    for batch in batches:
        doc, mark = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        data, offsets = text_bytes(batch.column(2))
        for first, last in slices(offsets):
            part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            if len(part) > len(up):
                up, down = _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))
            prints = _Prints(part, up, down)
            at, anchor = anchors(prints, edges)
            text = np.searchsorted(edges, at, "right") - 1
            long = edges[text + 1] - edges[text] >= LENGTH
            at, anchor, text = at[long], anchor[long], text[long]
            start = np.maximum(at + GRAM - LENGTH, edges[text])
            stop = np.minimum(at + LENGTH, edges[text + 1])
            around = mix(prints.of(start, stop) + (at - start).astype(np.uint64))
            docs, base = doc[first + text], (mark[first + text] << _TEXT_SHIFT) - edges[text]
            order = np.lexsort((at + base, docs, around, anchor))
            again = np.zeros(len(order), bool)
            again[1:] = (anchor[order][1:] == anchor[order][:-1]) & (around[order][1:] == around[order][:-1])
            # The same place in a repeated row is not an earlier one.
            again[1:] &= (docs[order][1:] != docs[order][:-1]) | ((at + base)[order][1:] != (at + base)[order][:-1])
            live, gone = order[~again], order[again]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([anchor[live].view(np.int64), mix(docs[gone].astype(np.uint64)).view(np.int64)])),
                pa.array(np.concatenate([around[live].view(np.int64), np.zeros(len(gone), np.int64)])),
                pa.array(np.concatenate([docs[live], docs[gone]])),
                pa.array(np.concatenate([(at + base)[live], (start + base)[gone]])),
                pa.array(np.concatenate([np.zeros(len(live), np.int64), (stop + base)[gone]]))],
                ["anchor", "around", "doc", "at", "stop"])


def _compare_surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove (stop > 0), and anchors whose surroundings differ (stop = 0).

    Rows come sorted by anchor, around, doc and at.  Only the first row of the
    last surroundings waits for the next batch, however many share an anchor.
    """
    names = ["anchor", "around", "doc", "at", "stop"]
    waiting, differs = np.zeros((5, 0), np.int64), False

    def send(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[k]) for k in (0, 2, 3, 4)], ["anchor", "doc", "at", "stop"])

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in names])
        done = rows[4] > 0
        if done.any():
            yield send(rows[:, done])
        rows = np.concatenate([waiting, rows[:, ~done]], axis=1)
        if not rows.shape[1]:
            continue
        fresh = np.ones(rows.shape[1], bool)
        fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        firsts = rows[:, fresh]
        owner = np.cumsum(fresh) - 1
        later = ~fresh & (rows[2:4] != firsts[2:4, owner]).any(axis=0)
        copies = rows[:, later]
        text = copies[3] >> _TEXT_SHIFT << _TEXT_SHIFT
        copies[4] = copies[3] + LENGTH  # the end of the text is applied last
        copies[3] = np.maximum(copies[3] + GRAM - LENGTH, text)
        same = firsts[0, 1:] == firsts[0, :-1]
        several = np.zeros(firsts.shape[1], bool)
        several[1:] |= same
        several[:-1] |= same
        several[0] |= differs
        waiting, differs = firsts[:, -1:], bool(several[-1])
        yield send(np.concatenate([copies, firsts[:, :-1][:, several[:-1]]], axis=1))
    if differs:
        yield send(waiting)


def _fetch_surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """group (the anchor), doc, at, before (bytes ahead of the anchor) and the surroundings of each listed anchor."""
    side = LENGTH - GRAM
    for batch in batches:
        for text, doc, listed in zip(*(batch.column(c) for c in ("text", "doc", "listed"))):
            data, doc, rows = text.as_py().encode(), doc.as_py(), []
            for anchor, place in ((x["anchor"], x["at"]) for x in listed.as_py()):
                at = place & ((1 << _TEXT_SHIFT) - 1)
                start = max(0, at - side)
                rows.append((anchor, doc, place, at - start, data[start:at + LENGTH]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["group", "doc", "at", "before", "bytes"])


def _column_sums(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Surroundings with every anchor in one column: first and end column, running sums of letters, factors by column."""
    side, width = LENGTH - GRAM, 2 * LENGTH - GRAM
    up, down = _powers(_BASE, width), _powers(pow(_BASE, -1, 2**64), width)
    flat = part["bytes"].combine_chunks()
    sizes = np.diff(np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1])
    first = side - part["before"].to_numpy()
    columns = np.arange(width)
    inside = (columns >= first[:, None]) & (columns < (first + sizes)[:, None])
    letters = np.zeros(inside.shape, np.uint64)
    letters[inside] = _BYTE[np.frombuffer(b"".join(flat.to_pylist()), np.uint8)]
    total = np.zeros((len(part), width + 1), np.uint64)
    np.cumsum(letters * up, axis=1, out=total[:, 1:])
    return first, first + sizes, total, down


def _string_prints(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the string at each start around each anchor, and whether it lies inside the text.

    Hashes are equal for equal strings with the same anchor at the same place in them.
    """
    starts = np.arange(LENGTH - GRAM + 1)
    first, end, total, down = _column_sums(part)
    prints = mix((total[:, LENGTH:] - total[:, :len(starts)]) * down[:len(starts)])
    prints = mix(prints + (starts.astype(np.uint64) + mix(part["group"].to_numpy().astype(np.uint64))[:, None]))
    return prints, (starts >= first[:, None]) & (starts + LENGTH <= end[:, None])


def _quarters(part: pa.Table) -> Iterator[pa.RecordBatch]:
    """Each surroundings up to four times, cut to the strings that start in a quarter of the places low to high.

    ``group`` is a hash of the stretch that all strings of the quarter share, ``whole`` one of all their bytes.
    """
    side = LENGTH - GRAM
    for step in range(0, len(part), 2000):
        rows = part.slice(step, 2000).combine_chunks()
        first, end, total, down = _column_sums(rows)
        low, high, data = rows["low"].to_numpy(), rows["high"].to_numpy(), rows["bytes"].to_pylist()
        doc, at, size = rows["doc"].to_numpy(), rows["at"].to_numpy(), (high - low) // 4 + 1
        for quarter in range(4):
            a = low + quarter * size
            b = np.minimum(a + size - 1, high)
            start, last = np.maximum(a, first), np.minimum(b, end - LENGTH)  # of the strings inside the text
            r = np.flatnonzero(start <= last)
            a, b, start, last = a[r], b[r], start[r], last[r]

            def prints(left: np.ndarray, right: np.ndarray, kind: np.ndarray) -> pa.Array:
                sums = mix((total[r, right] - total[r, left]) * down[left])
                return pa.array(mix(sums + kind.astype(np.uint64)).view(np.int64))

            yield pa.RecordBatch.from_arrays([
                prints(b, a + LENGTH, (a << 8) + b), prints(start, last + LENGTH, (start << 8) + last),
                pa.array(a), pa.array(b), pa.array(doc[r]), pa.array(at[r]), pa.array(side - start),
                pa.array([data[i][x:y] for i, x, y in zip(r, start - first[r], last + LENGTH - first[r])], pa.binary()),
                pa.array(np.zeros(len(r), np.int64))], _PARTED)


_PARTED = ["group", "whole", "low", "high", "doc", "at", "before", "bytes", "stop"]
_PARTED_SCHEMA = ", ".join(f"{c} {'binary' if c == 'bytes' else 'bigint'}" for c in _PARTED)


def _part_crowds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The quarters of surroundings that share their anchor with a crowd."""
    for batch in batches:
        part = pa.Table.from_batches([batch])
        for name, place in (("low", 0), ("high", LENGTH - GRAM)):
            part = part.append_column(name, pa.array(np.full(len(part), place)))
        yield from _quarters(part)


def _settle_groups(limit: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans to remove (stop > 0), and the quarters of groups of more than ``limit`` rows (stop = 0).

    Rows come sorted by group, whole, doc and at.  At most ``limit`` rows of the last
    group wait for the next batch.
    """
    def spans(doc: np.ndarray, at: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, none, pa.array(doc), pa.array(at), none,
                                           pa.nulls(len(doc), pa.binary()), pa.array(stop)], _PARTED)

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        _, which, sizes = np.unique(rows["group"].to_numpy(), return_inverse=True, return_counts=True)
        several = rows.filter(pa.array((sizes[which] > 1) & (sizes[which] <= limit))).sort_by([(c, "ascending") for c in ("group", "doc", "at")])
        for found in _compare_strings(several.combine_chunks().to_batches()):
            yield spans(*(c.to_numpy() for c in found.columns))
        yield from _quarters(rows.filter(pa.array(sizes[which] > limit)))

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, crowd, before = None, None, np.zeros((4, 0), np.int64)  # before: the first row of the last whole
        for batch in batches:
            if not len(batch):
                continue
            keys = np.concatenate([before, np.stack([batch.column(c).to_numpy() for c in ("group", "whole", "doc", "at")])], axis=1)
            fresh = np.ones(keys.shape[1], bool)
            fresh[1:] = (keys[:2, 1:] != keys[:2, :-1]).any(axis=0)
            firsts = keys[:, fresh]
            # The same place in a repeated row is not an earlier one.
            later = (keys[2:] != firsts[2:, np.cumsum(fresh) - 1]).any(axis=0)[before.shape[1]:]
            fresh, before = fresh[before.shape[1]:], firsts[:, -1:]
            copies = batch.filter(pa.array(later))
            start = copies.column("at").to_numpy() - copies.column("before").to_numpy()
            yield spans(copies.column("doc").to_numpy(), start, start + pc.binary_length(copies.column("bytes")).to_numpy())
            rows = pa.Table.from_batches([batch.filter(pa.array(fresh))])
            group = rows["group"].to_numpy()
            yield from _quarters(rows.filter(pa.array(group == crowd)))
            rows = rows.filter(pa.array(group != crowd))
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            last = rows["group"].to_numpy() == before[0, 0]
            yield from settle(rows.filter(pa.array(~last)))
            waiting = rows.filter(pa.array(last))
            if len(waiting) > limit:
                yield from _quarters(waiting)
                waiting, crowd = waiting.slice(0, 0), before[0, 0]
        if waiting:
            yield from settle(waiting)

    return groups


def _compare_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (doc, at, stop) of strings that an earlier surrounding of the same anchor holds too.

    Rows come sorted by group, doc and at.
    """
    side = LENGTH - GRAM
    for table, groups in whole_groups(batches, "group"):
        ends, step = [b for _, b in groups], 0
        while step < len(table):  # whole groups, about 5,000 rows at a time
            stop = next((e for e in ends if e >= step + 5000), len(table))
            part = table.slice(step, stop - step)
            step = stop
            doc, at = part["doc"].to_numpy(), part["at"].to_numpy()
            prints, whole = _string_prints(part)
            # Equal strings in order of position: all but the first have an earlier match.
            row, _ = np.nonzero(whole)
            _, earliest, which = np.unique(prints[whole], return_index=True, return_inverse=True)
            source = row[earliest][which]
            gone = np.zeros((len(part), side + 3), bool)
            gone[:, 1:-1][whole] = (source != row) & ((doc[source] != doc[row]) | (at[source] != at[row]))
            turn = np.diff(gone.astype(np.int8), axis=1)
            a, b = np.nonzero(turn == 1), np.nonzero(turn == -1)
            yield pa.RecordBatch.from_arrays([pa.array(doc[a[0]]), pa.array(at[a[0]] - side + a[1]),
                                              pa.array(at[a[0]] - side + b[1] - 1 + LENGTH)], ["doc", "at", "stop"])


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if wanted, what is left of every row (doc_id, text).

    Order is that of doc_id, then of position; matches never span two texts, and
    strings are judged in the input, not in what is left.  A null text is empty.
    Equal rows get equal results; different texts under one doc_id are ordered by
    hash.  A character that loses some of its bytes is left out of ``text``.
    """
    ship_package(docs.sparkSession)
    texts = _marked(docs)
    listed = texts.mapInArrow(_list_anchors, "anchor bigint, around bigint, doc bigint, at bigint, stop bigint")
    found = cut(listed.repartition("anchor").sortWithinPartitions("anchor", "around", "doc", "at")
                .mapInArrow(_compare_surroundings, "anchor bigint, doc bigint, at bigint, stop bigint"))
    open_anchors = found.where("stop = 0")
    crowds = open_anchors.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowded"))
    mark = F.shiftright("at", _TEXT_SHIFT).alias("mark")

    def surroundings(crowded: bool) -> DataFrame:
        listed = open_anchors.join(crowds.where(F.col("crowded") == crowded), "anchor").groupBy("doc", mark) \
            .agg(F.collect_list(F.struct("anchor", "at")).alias("listed"))
        return listed.join(texts, ["doc", "mark"]).select("doc", "text", "listed") \
            .mapInArrow(_fetch_surroundings, "group bigint, doc bigint, at bigint, before bigint, bytes binary")

    compared = surroundings(False).repartition("group").sortWithinPartitions("group", "doc", "at") \
        .mapInArrow(_compare_strings, "doc bigint, at bigint, stop bigint")
    spans = found.where("stop > 0").select("doc", "at", "stop").union(compared)
    parted, places = surroundings(True).mapInArrow(_part_crowds, _PARTED_SCHEMA), LENGTH - GRAM + 1
    while places > 1:  # a quarter of one place holds copies only
        places = (places - 1) // 4 + 1
        settled = parted.repartition("group").sortWithinPartitions("group", "whole", "doc", "at") \
            .mapInArrow(_settle_groups(CROWD), _PARTED_SCHEMA)
        spans = spans.union(settled.where("stop > 0").select("doc", "at", "stop"))
        parted = settled.where("stop = 0")
    place = (1 << _TEXT_SHIFT) - 1
    spans = spans.groupBy("doc", mark).agg(F.sort_array(F.collect_set(F.struct(
        F.col("at").bitwiseAND(F.lit(place)).alias("a"), (F.col("stop") - F.shiftleft(F.shiftright("at", _TEXT_SHIFT), _TEXT_SHIFT)).alias("b")))).alias("spans"))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_py().encode()
                left, at, removed, n = [], 0, 0, 0
                for span in spans.as_py() or ():
                    a, b = span["a"], min(span["b"], len(data))
                    if a > at or not n:
                        left.append(data[at:a])
                        n, at = n + 1, a
                    if b > at:
                        removed, at = removed + b - at, b
                left.append(data[at:])
                kept = b"".join(left)
                rows.append((len(data), removed, n, hashlib.sha256(kept).hexdigest())
                            + ((kept.decode("utf-8", "ignore"),) if keep_text else ()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, zip(*rows))] if rows else
                                             [pa.array([], t) for t in kinds], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["text"] * keep_text
    kinds = [pa.int64()] * 4 + [pa.string()] * (1 + keep_text)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", text string" * keep_text
    return texts.join(spans, ["doc", "mark"], "left").select("doc", "text", "spans").mapInArrow(clean, schema) \
        .withColumn("doc_id", F.when(F.col("doc_id") >= NO_ID, F.col("doc_id")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its passages of 100 bytes that occur earlier."""
    return remove_repeats(read_table(spark, folder, "documents"), keep_text=False)
