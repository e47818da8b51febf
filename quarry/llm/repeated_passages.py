"""Removing passages that the corpus has already had, to the byte.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier.  To find
all repeats without moving the whole corpus, every such window of a text is
known by its anchor, the short byte string inside it with the smallest hash.
Equal windows have equal anchors, so only text around an anchor that occurs
again can hold a repeat; this text alone is brought together, by anchor.

There, pieces equal to an earlier one are repeats as a whole.  The others are
sorted in shards.  Each shard gets a suffix array by
Larsson-Sadakane refinement and the common prefixes of neighbouring suffixes by
Kasai's rule; equal windows are neighbours with a long enough common prefix.
Where the text of one anchor spans several shards, the windows of the next
shard are looked up among the earlier ones by binary search.

An anchor may be common to a large part of the corpus with different text
around it, such as a line that many documents share.  Its text doesn't come
together in one place: each window around it goes by a digest of all its bytes,
so that only equal windows meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbytes import WordHasher, blocks, utf8
from quarry.session import cut_lineage

LENGTH = 100
#: Bytes of an anchor.
GRAM = 24
#: Bytes of text that travel as one row, are hashed at once, and are sorted at once.
BLOCK, STRETCH, SHARD = 1 << 23, 1 << 19, 1 << 20
#: An anchor with more pieces of text than this (about a block) is crowded: its windows are spread.
CROWD = BLOCK // (2 * LENGTH)

_PLACE = np.uint64(STRETCH * 2 - 1)
_AGAIN = np.uint64(1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive windows with one anchor: first window, end, anchor, and whether it may occur twice in the run.

    Windows don't cross rows.  Anchors are even numbers.
    """
    first, last = offsets[:-1], offsets[1:] - LENGTH + 1
    long = last > first
    first, last = first[long], last[long]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for begin in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[begin : begin + STRETCH + LENGTH - 1]
        grams = hasher.grams(part, GRAM)
        # leftmost smallest: the hash above, the place below
        low = sliding_min(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
        moves = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        anchors = grams[low[moves] & _PLACE] & ~_AGAIN
        new = np.append(True, anchors[1:] != anchors[:-1])
        runs, anchors, twice = moves[new] + begin, anchors[new], np.diff(np.append(np.flatnonzero(new), len(new))) > 1

        inside = slice(*np.searchsorted(last, begin, "right").reshape(1), np.searchsorted(first, begin + len(low)))
        starts = np.unique(np.concatenate([runs, first[inside], last[inside]]))
        starts = starts[(starts >= begin) & (starts < begin + len(low))]
        row = np.searchsorted(first, starts, "right") - 1
        valid = (row >= 0) & (starts < last[row]) if len(last) else np.zeros(len(starts), bool)
        run = np.searchsorted(runs, starts, "right") - 1
        ends = np.append(starts[1:], begin + len(low))
        found.append((starts[valid], ends[valid], anchors[run[valid]], twice[run[valid]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number in byte order, zeros beyond the end (a view, not a table)."""
    padded = np.append(text, np.zeros(2 * LENGTH, np.uint8))
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))


def suffix_array(words: np.ndarray, size: int, depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text in the order of their suffixes, and which of them tie with the one before.

    ``words`` is the text's ``words_at``.  Suffixes tie if they are equal for
    ``depth`` bytes or more.

    Larsson-Sadakane refinement: after sorting by eight bytes, the order within
    a group of equals follows from the ranks of what stands 8, 16, 32, ...
    bytes further on.  Suffixes that are already alone in their group rest.
    """
    order = np.argsort(words[:size])
    lead = words[order]
    new = np.append(True, lead[1:] != lead[:-1])[:size]
    slots = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0)) + 1  # 0 is for what lies beyond the end
    known = 8
    todo = slots[~(new & np.append(new[1:], True))]
    while known < depth and len(todo):
        places = order[todo]
        keys = rank[places] * (size + 1) + rank[np.minimum(places + known, size)]
        sub = np.argsort(keys)
        places, keys = places[sub], keys[sub]
        new = np.append(True, keys[1:] != keys[:-1])
        order[todo] = places
        rank[places] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))] + 1
        todo = todo[~(new & np.append(new[1:], True))]
        known *= 2
    ranks = rank[order]
    return order, np.append(False, ranks[1:] == ranks[:-1])[:size]


def common_prefixes(words: np.ndarray, order: np.ndarray, ties: np.ndarray, most: int = LENGTH, lane: int = 256) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before it, up to ``most``.

    Kasai's rule: one byte further on in the text, the common prefix is at most
    one byte shorter, so comparing goes on where it stopped.  (Not behind a tie,
    whose order means nothing.)  The text is walked in many lanes side by side.
    """
    size = len(order)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    tied = np.zeros(size, bool)
    tied[order] = ties
    shared = np.zeros(size, np.int64)
    at = np.arange(0, size, lane)
    have = np.zeros(len(at), np.int64)
    for _ in range(min(lane, size)):
        if at[-1] >= size:
            at, have = at[:-1], have[:-1]
        other, tie = before[at], tied[at]
        have = np.maximum(have - 1, 0) * (other >= 0)
        open_ = np.flatnonzero((other >= 0) & ~tie)
        while len(open_):
            more = have[open_]
            apart = words[at[open_] + more] ^ words[other[open_] + more]
            # equal bytes come before the highest set bit; without the bit below it, rounding can't move it
            same = (64 - np.frexp((apart & ~(apart >> np.uint64(1))).astype(float))[1]) // 8
            have[open_] = np.minimum(more + same, most)
            open_ = open_[(same == 8) & (have[open_] < most)]
        shared[at] = np.where(tie, most, have)
        have[tie] = 0
        at = at + 1
    return shared[order]


def look_up(words: np.ndarray, known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for windows among sorted ones: the place in ``known``, and whether an equal one is there."""
    low, high, equal = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(known)), np.zeros(len(wanted), bool)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less, tied = np.zeros(len(open_), bool), np.arange(len(open_))
        for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            a, b = words[known[middle[tied]] + k], words[wanted[open_[tied]] + k]
            less[tied] = a < b
            tied = tied[a == b]
        here = open_[tied]
        equal[here] = True
        low[here] = high[here] = middle[tied]
        apart = np.ones(len(open_), bool)
        apart[tied] = False
        low[open_[apart & less]] = middle[apart & less] + 1
        high[open_[apart & ~less]] = middle[apart & ~less]
        open_ = open_[low[open_] < high[open_]]
    return low, equal


def name_windows(text: np.ndarray, starts: np.ndarray, anchors: np.ndarray, shard: int = SHARD) -> np.ndarray:
    """A number for each place where a window starts, equal where the windows are equal; -1 elsewhere.

    ``starts`` cuts the text into pieces, sorted by anchor; the text's end is
    its last entry.
    """
    names, known, count, begin = np.full(len(text), -1), np.zeros(0, np.int64), 0, 0
    words = words_at(text)
    while begin < len(starts) - 1:
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + shard, "right")) - 1)
        low, high = starts[begin], starts[end]
        own = words_at(text[low:high]).astype(np.uint64)
        order, ties = suffix_array(own, high - low)
        group = np.cumsum(common_prefixes(own, order, ties) < LENGTH)
        room = np.repeat(starts[begin + 1 : end + 1], np.diff(starts[begin : end + 1])) - np.arange(low, high)
        whole = room[order] >= LENGTH
        places, group = order[whole] + low, group[whole]
        new = np.append(True, group[1:] != group[:-1])[: len(group)]
        first = places[new]
        at, equal = look_up(words, known, first)
        number = count + np.cumsum(~equal) - 1
        number[equal] = names[known[at[equal]]]
        names[places] = number[np.cumsum(new) - 1]
        count += int((~equal).sum())
        # only the last anchor can go on in the next shard
        known = np.insert(known, at[~equal], first[~equal])
        piece = np.searchsorted(starts, known, "right") - 1
        known = known[anchors[piece] == anchors[min(end, len(anchors) - 1)]]
        begin = end
    return names


def repeats(text: np.ndarray, starts: np.ndarray, anchors: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where windows start that are equal to an earlier one.

    Piece k of the text begins at ``places[k]`` of document ``ids[k]``.
    """
    names = name_windows(text, starts, anchors)
    at = np.flatnonzero(names >= 0)
    piece = np.searchsorted(starts, at, "right") - 1
    # by document, then by place; no text has 2^40 bytes
    when = np.unique(ids, return_inverse=True)[1][piece] << 40 | places[piece] + at - starts[piece]
    earliest = np.full(int(names.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, names[at], when)
    return at[when > earliest[names[at]]]


_NO_ID = np.iinfo(np.int64).max
_NEVER = (_NO_ID, _NO_ID)
_PIECE = np.dtype([("anchor", "<u8"), ("id", "<i8"), ("row", "<i4"), ("size", "<i4"), ("start", "<i8")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])
_WINDOW = np.dtype([("high", "<u8"), ("low", "<u8"), ("id", "<i8"), ("start", "<i8"), ("row", "<i4")])


def _joined(column: list[bytes] | None, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(column or []), kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, part, edges in blocks(*utf8(batch.column(1)), BLOCK):
            ids = batch.column(0).slice(row, len(edges) - 1)
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.record_batch([pa.array([number]), ids, pa.array([edges.tobytes()]), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)])], ["block", "ids", "edges", "text"])
            number += 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
    """Each block's number, ids, bytes, offsets and what was joined to it."""
    for batch in batches:
        for k in range(len(batch)):
            edges = np.frombuffer(batch.column(2)[k].as_py(), np.int64)
            data = np.frombuffer(pa.decompress(batch.column(3)[k].as_buffer(), int(edges[-1]), "zstd"), np.uint8)
            yield batch.column(0)[k].as_py(), batch.column(1)[k].values, data, edges, batch.column(4)[k].as_py() if batch.num_columns > 4 else []


def _anchors(buckets: int):
    """The anchors of each block, marked where they occur twice in it, and how many different pieces of text each has there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False)
        for block, _, data, edges, _ in _read(batches):
            starts, ends, anchors, twice = anchored_runs(data, edges, hasher)
            anchors, owner, times = np.unique(anchors | twice.astype(np.uint64), return_inverse=True, return_counts=True)
            several = np.flatnonzero(times[owner] > 1)
            whole = data.tobytes()
            different = {whole[a:b]: k for a, b, k in zip(starts[several].tolist(), (ends[several] + LENGTH - 1).tolist(), owner[several].tolist())}
            pieces = np.maximum(np.bincount(np.array([*different.values()], np.int64), minlength=len(anchors)), 1).astype(np.uint32)
            anchors |= (times > 1).astype(np.uint64)
            for bucket, own in _by_bucket(anchors >> _AGAIN, buckets):
                yield pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "block": [block], "anchors": [anchors[own].tobytes()], "pieces": [pieces[own].tobytes()]})

    return run


def _by_bucket(numbers: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (numbers % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for k, (low, high) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
        if low < high:
            yield k, order[low:high]


def _recurring(crowd: int):
    """For each block, which of its anchors occur again anywhere, marked where they are crowded."""

    def run(table: pa.Table) -> pa.Table:
        column = table.column("anchors").to_pylist()
        marked, owner = _joined(column, np.uint64), np.repeat(np.arange(len(column)), [len(x) // 8 for x in column])
        order = np.argsort(marked, kind="stable")
        marked, owner, pieces = marked[order], owner[order], _joined(table.column("pieces").to_pylist(), np.uint32)[order]
        anchors = marked & ~_AGAIN
        new = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]
        group = np.cumsum(new) - 1
        often = np.bincount(group, 1 + (marked & _AGAIN)) > 1
        anchors |= (np.bincount(group, pieces) > crowd)[group].astype(np.uint64)
        anchors, owner = anchors[often[group]], owner[often[group]]
        order = np.argsort(owner, kind="stable")
        parts = np.split(anchors[order], np.searchsorted(owner[order], np.arange(1, len(column))))
        return pa.table({"block": table.column("block"), "anchors": pa.array([x.tobytes() for x in parts], pa.binary())}).filter(pa.array([len(x) > 0 for x in parts]))

    return run


def _late(texts: list[bytes], pieces: np.ndarray) -> np.ndarray:
    """Which pieces are equal to an earlier one."""
    when = list(zip(pieces["id"].tolist(), pieces["start"].tolist()))
    earliest: dict[bytes, tuple[int, int]] = {}
    for text, time in zip(texts, when):
        if time < earliest.get(text, _NEVER):
            earliest[text] = time
    return np.array([time > earliest.get(text, time) for text, time in zip(texts, when)], bool)


def _whole(pieces: np.ndarray) -> np.ndarray:
    """The spans that pieces cover."""
    spans = np.zeros(len(pieces), _SPAN)
    spans["row"], spans["start"], spans["end"] = pieces["row"], pieces["start"], pieces["start"] + pieces["size"]
    return spans


def _windows(text: bytes, edges: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All windows that start between ``starts`` and ``ends``, by digest."""
    sizes = ends - starts
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    digests = b"".join([hashlib.blake2b(text[k : k + LENGTH], digest_size=16).digest() for k in at.tolist()])
    windows = np.zeros(len(at), _WINDOW)
    windows["high"], windows["low"] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    windows["row"] = np.searchsorted(edges, at, "right") - 1
    windows["start"], windows["id"] = at - edges[windows["row"]], ids[windows["row"]]
    return windows


def _late_windows(windows: np.ndarray) -> np.ndarray:
    """Which windows are equal to an earlier one."""
    order = np.lexsort([windows[c] for c in ("start", "id", "low", "high")])
    high, low, ids, starts = (windows[c][order] for c in ("high", "low", "id", "start"))
    new = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    late = np.zeros(len(order), bool)
    late[order] = (ids != ids[first]) | (starts != starts[first])
    return late


def _covered(windows: np.ndarray) -> np.ndarray:
    """The spans that windows cover."""
    spans = np.zeros(len(windows), _SPAN)
    spans["row"], spans["start"], spans["end"] = windows["row"], windows["start"], windows["start"] + LENGTH
    return spans


def _pieces(buckets: int):
    """Text around recurring anchors, and digests of the windows around crowded ones; of equal ones nearby only the earliest has to travel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=False)
        for block, ids, data, edges, recurring in _read(batches):
            wanted = np.sort(_joined(recurring, np.uint64))
            starts, ends, anchors, twice = anchored_runs(data, edges, hasher)
            found = wanted[np.minimum(np.searchsorted(wanted, anchors), len(wanted) - 1)]
            hit, crowded = found == anchors, found == anchors | _AGAIN
            ids, whole = ids.fill_null(_NO_ID).to_numpy(), data.tobytes()
            first, last = starts[crowded], ends[crowded]
            parts = np.flatnonzero(np.diff(np.cumsum(last - first) // STRETCH, prepend=-1))
            for low, high in zip(parts.tolist(), [*parts[1:].tolist(), len(first)]):
                windows = _windows(whole, edges, ids, first[low:high], last[low:high])
                late = _late_windows(windows)
                sure, windows = merged(_covered(windows[late])), windows[~late]
                for bucket, own in _by_bucket(windows["high"], buckets):
                    yield pa.record_batch({
                        "bucket": pa.array([bucket], pa.int32()), "block": [block], "pieces": [b""], "text": [b""], "sure": [sure.tobytes()], "windows": [windows[own].tobytes()],
                    })
                    sure = sure[:0]
            starts, ends, anchors, twice = starts[hit], ends[hit] + LENGTH - 1, anchors[hit], twice[hit]
            rows = np.searchsorted(edges, starts, "right") - 1
            pieces = np.zeros(len(starts), _PIECE)
            pieces["anchor"], pieces["row"], pieces["size"], pieces["start"] = anchors | twice.astype(np.uint64), rows, ends - starts, starts - edges[rows]
            pieces["id"] = ids[rows]
            texts = [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            late = _late(texts, pieces)
            for bucket, own in _by_bucket(anchors >> _AGAIN, buckets):
                travel, sure = own[~late[own]], _whole(pieces[own[late[own]]])
                yield pa.record_batch({
                    "bucket": pa.array([bucket], pa.int32()), "block": [block], "pieces": [pieces[travel].tobytes()],
                    "text": [pa.compress(b"".join([texts[k] for k in travel.tolist()]), "zstd", asbytes=True)], "sure": [sure.tobytes()], "windows": [b""],
                })

    return run


def _spans(table: pa.Table) -> pa.Table:
    """What is repeated in each block, as far as the text of one bucket shows."""
    columns = [np.frombuffer(x, _PIECE) for x in table.column("pieces").to_pylist()]
    pieces, owner = np.concatenate(columns), np.repeat(np.arange(len(columns)), [len(x) for x in columns])
    texts: list[bytes] = []
    for own, packed in zip(columns, table.column("text").to_pylist()):
        ends = np.cumsum(own["size"], dtype=np.int64).tolist()
        text = pa.decompress(packed, ends[-1], "zstd", asbytes=True) if ends else b""
        texts += [text[a:b] for a, b in zip([0, *ends], ends)]
    late = _late(texts, pieces)
    # a piece that is alone with its anchor now, and has it only once, holds no further repeat
    order = np.argsort(pieces["anchor"], kind="stable")
    order = order[~late[order]]
    anchors = pieces["anchor"][order] & ~_AGAIN
    group = np.cumsum(np.append(True, anchors[1:] != anchors[:-1])[: len(order)]) - 1
    order = order[np.bincount(group, 1 + (pieces["anchor"][order] & _AGAIN))[group] > 1]
    sorted_ = pieces[order]
    starts = np.append(0, np.cumsum(sorted_["size"], dtype=np.int64))
    found = repeats(np.frombuffer(b"".join([texts[k] for k in order.tolist()]), np.uint8), starts, sorted_["anchor"] & ~_AGAIN, sorted_["id"], sorted_["start"])
    new = np.append(True, np.diff(found) > 1)[: len(found)]
    first, last = found[new], found[np.append(new[1:], True)[: len(found)]]
    piece = np.searchsorted(starts, first, "right") - 1
    spans = np.zeros(len(first), _SPAN)
    spans["row"], spans["start"] = sorted_["row"][piece], sorted_["start"][piece] + first - starts[piece]
    spans["end"] = spans["start"] + last - first + LENGTH
    spans, owner = np.append(spans, _whole(pieces[late])), np.append(owner[order[piece]], owner[late])
    column = table.column("windows").to_pylist()
    windows = _joined(column, _WINDOW)
    late = _late_windows(windows)
    spans = np.append(spans, _covered(windows[late]))
    owner = np.append(owner, np.repeat(np.arange(len(column)), [len(x) // _WINDOW.itemsize for x in column])[late])
    order = np.argsort(owner, kind="stable")
    parts = np.split(spans[order], np.searchsorted(owner[order], np.arange(1, len(columns))))
    return pa.table({"block": table.column("block"), "spans": pa.array([a.tobytes() + b for a, b in zip(parts, table.column("sure").to_pylist())], pa.binary())})


def merged(spans: np.ndarray) -> np.ndarray:
    """Maximal runs of the bytes that spans cover, row by row."""
    spans = np.unique(spans)
    reach = np.maximum.accumulate(spans["row"] << 40 | spans["end"])
    new = np.append(True, (spans["row"] << 40 | spans["start"])[1:] > reach[:-1])[: len(spans)]
    new[1:] |= spans["row"][1:] != spans["row"][:-1]
    out = spans[new]
    out["end"] = reach[np.append(new[1:], True)[: len(spans)]] & (1 << 40) - 1
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each document."""
    for _, ids, data, edges, found in _read(batches):
        spans, rows = merged(_joined(found, _SPAN)), len(edges) - 1
        removed = np.bincount(spans["row"], spans["end"] - spans["start"], rows).astype(np.int64)
        keep = np.ones(len(data), bool)
        for low, high in zip((edges[spans["row"]] + spans["start"]).tolist(), (edges[spans["row"]] + spans["end"]).tolist()):
            keep[low:high] = False
        left, ends = data[keep].tobytes(), (edges[1:] - np.cumsum(removed)).tolist()
        kept = [left[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        columns = [ids, np.diff(edges), removed, np.bincount(spans["row"], minlength=rows), [hashlib.sha256(x).hexdigest() for x in kept], pa.array(kept, pa.binary())]
        yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Cut every byte that a string of ``LENGTH`` bytes covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Ids are whole numbers; a document without one comes after all others.
    Strings are judged on the corpus as given, not on what is left of it.
    Returns one row per row of ``docs``: the id, ``n_bytes`` of the text in
    UTF-8, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``
    (lowercase hex, of the remaining bytes) and ``kept_text``, these bytes (a
    cut may split a character).  A null text is empty, and nothing is removed
    from a text that is too short.  Rows that repeat an id are one document:
    none comes before the other, and equal ones lose the same bytes.  Other
    columns are ignored.  Around an anchor with more than ``crowd`` pieces of
    text, windows are compared one by one in many tasks; the result is the same.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = cut_lineage(docs.select(id_col, text_col).mapInArrow(_blocks, f"block long not null, ids array<{kind}>, edges binary, text binary"))
    buckets = texts.count() // 2 + 1
    anchors = texts.mapInArrow(_anchors(buckets), "bucket int, block long, anchors binary, pieces binary")
    recurring = anchors.groupBy("bucket").applyInArrow(_recurring(crowd), "block long, anchors binary").groupBy("block").agg(F.collect_list("anchors").alias("anchors"))
    pieces = texts.join(recurring, "block").mapInArrow(_pieces(buckets), "bucket int, block long, pieces binary, text binary, sure binary, windows binary")
    spans = pieces.groupBy("bucket").applyInArrow(_spans, "block long, spans binary").groupBy("block").agg(F.collect_list("spans").alias("spans"))
    cut = texts.join(spans, "block", "left").mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")
    return cut.withColumnRenamed("id", id_col)
