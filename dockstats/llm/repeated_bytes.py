"""Remove byte strings that an earlier document already has, wherever they start.

Documents lie in blocks. The least long gram of a window is its mark, so equal windows
have the same mark wherever they occur. Blocks first compare marks, four bytes for each
different one. Only windows whose mark another document has too can be repeated.

A block cuts these windows into pieces: runs whose least short gram is the same. It
sends each different piece once to the bucket of that gram. There a suffix sort
brings equal windows together, and each block hears which of its windows start in
an earlier document. However often a passage occurs, a bucket receives it once from
each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.llm.suffixes import WORD, PrefixHashes, big_endian_words, sorted_windows

#: Bytes of a gram; windows must be at least as long.
GRAM = 2 * WORD
#: Text per block and per bucket, about.
BLOCK_BYTES = 2_000_000
BUCKET_BYTES = 1_000_000
#: Text whose marks are compared in one task, about.
MARKED_BYTES = 20_000_000
#: Most windows in a piece.
PIECE = 64
#: Bytes that a bucket sorts at a time.
SORTED_BYTES = 8_000_000
CODEC = pa.Codec("zstd", compression_level=1)
#: Stands for a missing id: later than all others.
NO_ID = 2**63 - 1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``size`` numbers long, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _least_grams(words: np.ndarray, window: int, gram: int = GRAM) -> np.ndarray:
    """The least gram hash within the window at each place."""
    last = len(words) - gram + 1
    codes = words[:last] * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(WORD, gram, WORD):
        codes ^= words[offset : last + offset]
        codes *= np.uint64(0xD6E8FEB86659FD93)
        codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    width, size = window - gram + 1, 1
    while size < width:
        step = min(size, width - size)
        codes = np.minimum(codes[:-step], codes[step:])
        size += step
    return codes


class Texts(NamedTuple):
    """The texts of a block in order of id, end to end."""

    ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray  #: where each text ends in ``data``
    words: np.ndarray
    at: np.ndarray  #: where the windows start

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, places, side="right")]


def _texts(table: pa.Table, window: int) -> Texts:
    rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].cast(pa.binary()).to_pylist(), strict=True))
    ends = np.cumsum([len(t) for _, t in rows], dtype=np.int64)
    data = np.frombuffer(b"".join(t for _, t in rows), np.uint8)
    sizes = np.maximum(np.diff(ends, prepend=0) - window + 1, 0)
    return Texts(np.array([i for i, _ in rows], np.int64), data, ends, big_endian_words(data), ranges(ends - np.diff(ends, prepend=0), sizes))


class Marks(NamedTuple):
    """The different marks of a block's windows, in order."""

    marks: np.ndarray
    repeated: np.ndarray  #: whether two documents of the block have the mark
    sizes: np.ndarray  #: of the runs of windows with the same mark
    mark: np.ndarray  #: of each run, as its place in ``marks``

    def buckets(self, buckets: int) -> np.ndarray:
        """Ascending, as marks are."""
        return ((self.marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _marks(texts: Texts, window: int) -> Marks:
    # Longer grams are rarer, but shorter ones make fewer runs.
    least = _least_grams(texts.words, window, max(GRAM, window * 2 // 3 // WORD * WORD))[texts.at]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(texts.at) != 1)))
    # Least values are small ones: spread them over all numbers.
    marks, index, mark = np.unique(least[first] * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
    ids, last = texts.ids_at(texts.at[first]), np.zeros(len(marks), np.int64)
    np.maximum.at(last, mark, np.arange(len(mark)))
    return Marks(marks, ids[index] != ids[last], np.diff(first, append=len(least)), mark)


def _ask(table: pa.Table, window: int, buckets: int) -> pa.Table:
    """One row per bucket with the block's marks."""
    texts, block = _texts(table, window), table["block"][0].as_py()
    rows = []
    if len(texts.at):
        marks = _marks(texts, window)
        bucket = marks.buckets(buckets)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = np.split(marks.marks.astype("<u4"), first[1:])
        rows = [{"bucket": b, "block": block, "marks": m.tobytes()} for b, m in zip(bucket[first].tolist(), parts, strict=True)]
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("marks", pa.binary())]))


def _answer(table: pa.Table) -> pa.Table:
    """For each block which of its marks other blocks have too, a bit each."""
    parts = [np.frombuffer(m, "<u4") for m in table["marks"].to_pylist()]
    _, mark, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(count[mark] > 1, np.cumsum([len(p) for p in parts])[:-1])
    bits = pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())
    return pa.table([table["block"], table["bucket"], bits], names=["block", "bucket", "shared"])


def _repeatable(texts: Texts, answers: pa.Table, window: int, buckets: int) -> np.ndarray:
    """The windows whose mark another document has too."""
    marks = _marks(texts, window)
    wanted, bucket = marks.repeated, marks.buckets(buckets)
    for number, bits in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist(), strict=True):
        low, high = np.searchsorted(bucket, [number, number + 1])
        wanted[low:high] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low).astype(bool)
    return texts.at[np.repeat(wanted[marks.mark], marks.sizes)]


class Block(NamedTuple):
    """The texts of a block in order of id, cut into pieces."""

    ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray  #: where each text ends in ``data``
    starts: np.ndarray  #: of the pieces
    counts: np.ndarray  #: windows in each piece
    model: np.ndarray  #: the first piece equal to each piece
    sent: np.ndarray  #: the different pieces, in order of bucket
    bucket: np.ndarray  #: of each piece in ``sent``

    def piece_ids(self) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, self.starts, side="right")]


def cut(table: pa.Table, answers: pa.Table, window: int, buckets: int, mark_buckets: int) -> Block:
    """The block that holds the rows (``doc_id``, ``text``) of a table."""
    texts = _texts(table, window)
    ids, data, ends, words, at = texts
    if len(at):
        at = _repeatable(texts, answers, window, mark_buckets)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Block(ids, data, ends, none, none, none, none, none)
    least = _least_grams(words, window)
    keys = least[at]
    new = np.append(True, (at[1:] != at[:-1] + 1) | (keys[1:] != keys[:-1]))
    run = np.flatnonzero(new)
    new |= ranges(np.zeros(len(run), np.int64), np.diff(run, append=len(at))) % PIECE == 0
    first = np.flatnonzero(new)
    starts, counts, keys = at[first], np.diff(first, append=len(at)), keys[first]
    model = _models(data, words, starts, counts + window - 1, window + PIECE)
    sent = np.flatnonzero(model == np.arange(len(model)))
    bucket = (keys[sent] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return Block(ids, data, ends, starts, counts, model, sent[order], bucket[order])


def _models(data: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int) -> np.ndarray:
    """For each piece the first one with the same bytes, found by hash and compared."""
    hashes = PrefixHashes(data, longest, 0)
    codes = hashes.prefix[starts + sizes] - hashes.prefix[starts] * hashes.powers[sizes]
    _, index, inverse = np.unique(codes, return_index=True, return_inverse=True)
    model = index[inverse]
    again = np.flatnonzero(model != np.arange(len(model)))
    a, b, size = starts[again], starts[model[again]], sizes[again]
    equal = size == sizes[model[again]]
    for offset in range(0, longest, WORD):
        place = np.minimum(offset, size - WORD)
        equal &= words[a + place] == words[np.minimum(b + place, len(words) - 1)]
    model[again[~equal]] = again[~equal]
    return model


def _send(block: Block, number: int, window: int) -> pa.Table:
    """One row per bucket with the pieces meant for it."""
    starts, counts = block.starts[block.sent], block.counts[block.sent]
    sizes = counts + window - 1
    first = np.flatnonzero(np.diff(block.bucket, prepend=-1))
    borders = np.append(first, len(starts)).astype(np.int32)
    data = block.data[ranges(starts, sizes)]
    offsets = np.append(0, np.cumsum(sizes))[borders]
    lists = (pa.ListArray.from_arrays(pa.array(borders), pa.array(v)) for v in (counts.astype(np.int32), block.piece_ids()[block.sent]))
    # Neighbouring pieces overlap in part, so packing them saves much of the shuffle.
    packed = pa.array([CODEC.compress(data[a:b], asbytes=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
    columns = [pa.array(block.bucket[first]), pa.array(np.full(len(first), number)), packed, *lists]
    return pa.table(columns, names=["bucket", "block", "data", "counts", "ids"])


def _repeated(data: np.ndarray, starts: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows (as places in ``starts``) that may have equals, with the number of
    each one's group of equal windows."""
    codes = np.zeros(len(starts), np.uint32)
    # In slices, as hashes take many times the room of the text.
    for low in range(0, len(starts), SORTED_BYTES):
        part = starts[low : low + SORTED_BYTES]
        text = data[part[0] : part[-1] + window]
        hashes, at = PrefixHashes(text, window, 0), part - part[0]
        full = hashes.prefix[at + window] - hashes.prefix[at] * hashes.powers[window]
        codes[low : low + SORTED_BYTES] = (full * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    bits = np.uint32(max(1, 32 - (4 * len(starts)).bit_length()))
    found = np.flatnonzero(np.bincount(codes >> bits)[codes >> bits] > 1)
    if len(data) <= SORTED_BYTES:
        order, group = sorted_windows(data, starts[found], window)
        yield np.searchsorted(starts, order), group
        return
    # Equal windows have equal codes, so a large bucket can be sorted in portions.
    portions = 1 + len(found) * window // SORTED_BYTES
    for portion in range(portions):
        some = found[codes[found] % portions == portion]
        text = data[ranges(starts[some], np.full(len(some), window))]
        order, group = sorted_windows(text, np.arange(len(some)) * window, window)
        yield some[order // window], group


def _first_holders(table: pa.Table, window: int) -> pa.Table:
    """For each block the runs of its windows that an earlier document has too, as
    places among the windows it sent, with that document's id."""
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
    counts, ids = flat("counts").astype(np.int64), flat("ids")
    sizes = counts + window - 1
    pieces = np.concatenate([c.value_lengths().to_numpy() for c in table["counts"].chunks])
    rows = np.append(0, np.cumsum(pieces))
    length = np.diff(np.append(0, np.cumsum(sizes))[rows]).tolist()
    data = b"".join(CODEC.decompress(d, n, asbytes=True) for d, n in zip(table["data"].to_pylist(), length, strict=True))
    data = np.frombuffer(data, np.uint8)
    starts = ranges(np.cumsum(sizes) - sizes, counts)
    own = np.repeat(ids, counts)
    least = own.copy()
    for places, group in _repeated(data, starts, window):
        if len(places):
            new = np.flatnonzero(np.diff(group, prepend=-1))
            least[places] = np.minimum.reduceat(own[places], new)[group]
    borders = np.append(0, np.cumsum(counts))[rows]
    earlier = np.flatnonzero(least < own)
    row = np.searchsorted(borders, earlier, side="right") - 1
    new = np.append(True, (np.diff(earlier) != 1) | (np.diff(least[earlier]) != 0) | (np.diff(row) != 0))[: len(earlier)]
    first = np.flatnonzero(new)
    length, row, at = np.diff(first, append=len(earlier)), row[first], earlier[first]
    heard, begin = np.unique(row, return_index=True)
    begin = pa.array(np.append(begin, len(row)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(begin, pa.array(v)) for v in ((at - borders[row]).astype(np.int32), length.astype(np.int32), least[at])]
    kept = table.select(["block", "bucket"]).take(pa.array(heard))
    return pa.table([*kept.columns, *lists], names=["block", "bucket", "at", "length", "first"])


def _remove(block: Block, replies: pa.Table, window: int) -> pa.Table:
    """The texts without the windows that earlier documents have."""
    counts = block.counts[block.sent]
    base = np.cumsum(counts) - counts
    first = np.repeat(block.piece_ids()[block.sent], counts)
    for bucket, at, length, ids in zip(*(replies[c] for c in ("bucket", "at", "length", "first")), strict=True):
        start = base[np.searchsorted(block.bucket, bucket.as_py())]
        at, length, ids = (v.values.to_numpy().astype(np.int64) for v in (at, length, ids))
        first[ranges(start + at, length)] = np.repeat(ids, length)
    place = np.zeros(len(block.starts), np.int64)
    place[block.sent] = base
    gone = first[ranges(place[block.model], block.counts)] < np.repeat(block.piece_ids(), block.counts)
    gone = ranges(block.starts, block.counts)[gone]
    change = np.zeros(len(block.data) + 1, np.int32)
    change[gone] += 1
    change[gone + window] -= 1
    covered = np.cumsum(change[:-1]) > 0
    columns = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    for i, end, size in zip(block.ids.tolist(), block.ends, np.diff(block.ends, prepend=0), strict=True):
        text, out = block.data[end - size : end], covered[end - size : end]
        spans = int((out[1:] & ~out[:-1]).sum() + out[:1].sum())
        values = (None if i == NO_ID else i, int(size), int(out.sum()), spans, text[~out].tobytes())
        for column, value in zip(columns.values(), values, strict=True):
            column.append(value)
    return pa.table([pa.array(v, pa.binary() if c == "kept" else pa.int64()) for c, v in columns.items()], names=list(columns))


def drop_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the bytes covered by a string of ``window`` bytes that
    also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes that stay; a cut can fall within a character. Strings are
    judged on the texts as given. Null texts count as empty. Rows that share an id
    take nothing from each other; a row without an id comes after all others.
    """
    if window < GRAM:
        raise ValueError(f"windows need at least {GRAM} bytes")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")).cast("long"))).first()[0] or 0
    blocks, buckets = 1 + size // BLOCK_BYTES, 1 + size // BUCKET_BYTES
    mark_buckets = 1 + size // MARKED_BYTES
    key = F.xxhash64("doc_id", F.octet_length("text"))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("block", F.pmod(key, F.lit(blocks)))
    blocks_of_text = texts.groupBy("block")

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _send(cut(table, answers, window, buckets, mark_buckets), table["block"][0].as_py(), window)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        answer = pc.is_valid(replies["shared"])
        block = cut(table, replies.filter(answer), window, buckets, mark_buckets)
        return _remove(block, replies.filter(pc.invert(answer)), window)

    asked = blocks_of_text.applyInArrow(lambda table: _ask(table, window, mark_buckets), "bucket long, block long, marks binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block long, bucket long, shared binary")
    sent = blocks_of_text.cogroup(answers.groupBy("block")).applyInArrow(
        send, "bucket long, block long, data binary, counts array<int>, ids array<long>"
    )
    replies = sent.groupBy("bucket").applyInArrow(
        lambda table: _first_holders(table, window), "block long, bucket long, at array<int>, length array<int>, first array<long>"
    )
    replies = replies.unionByName(answers, allowMissingColumns=True)
    return blocks_of_text.cogroup(replies.groupBy("block")).applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
