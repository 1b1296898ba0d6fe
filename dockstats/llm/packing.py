"""Pack token pieces into sequences of a fixed size, as few as possible.

Only the histogram of piece lengths decides how lengths are combined, and it has
no more entries than a sequence has tokens. The configuration linear program
over it (how many sequences take which combination) is solved by multiplicative
weights: each round prices classes of like lengths, finds the most valuable
combination by knapsack dynamic programming, and lowers the prices it covers. Its
combinations take nearly all pieces; the few left go where they fit best. Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.llm.rows import map_documents
from dockstats.llm.tokens import text_tokens
from dockstats.session import fresh_dir

#: A way to fill a sequence: the lengths in it, and how many sequences use it.
Combination = tuple[tuple[int, ...], int]
#: Fewer pieces are packed in several ways.
FEW_PIECES = 2000


def _most_valuable(sizes: np.ndarray, values: np.ndarray, size: int) -> list[int]:
    """Indexes of the items that fit together and are worth most."""
    best = np.zeros(size + 1)
    taken = np.zeros((len(sizes), size + 1), bool)
    for row, n, v in zip(taken, sizes.tolist(), values.tolist(), strict=True):
        with_it = best[: size + 1 - n] + v
        np.greater(with_it, best[n:], out=row[n:])
        np.maximum(with_it, best[n:], out=best[n:])
    out, room = [], size
    for i in range(len(sizes) - 1, -1, -1):
        if taken[i, room]:
            out.append(i)
            room -= int(sizes[i])
    return out


class _Prices:
    """The linear program over classes of lengths: what a piece of each is worth.

    ``tops`` has the longest length of each class, ``counts`` its pieces. A class
    gets cheaper by the share of its pieces that combinations have covered.
    """

    def __init__(self, tops: np.ndarray, counts: np.ndarray, size: int):
        self.tops, self.counts = tops, counts
        self.covered = np.zeros(len(tops))
        # Long pieces start dearer a token, as they are harder to place.
        self.first = (tops / size) ** 1.2
        # The knapsack counts in units of a few tokens.
        unit = max(1, size // 1024)
        cells, self.room = -(-tops // unit), size // unit
        # A class may be in a combination several times: as one, two, four ... of it.
        items = [(i, 2**k) for i, n in enumerate(cells.tolist()) for k in range(int(min(self.room // n, counts[i])).bit_length())]
        self.which, self.times = np.array(items).T
        self.cells = cells[self.which] * self.times

    def combination(self, left: np.ndarray) -> np.ndarray:
        """How often each class is in the most valuable combination of what is left."""
        fits = (self.cells <= self.room) & (self.times <= left[self.which])
        which, times = self.which[fits], self.times[fits]
        values = (self.first * np.exp(-6.0 * self.covered))[which] * times
        chosen = _most_valuable(self.cells[fits], values, self.room)
        return np.bincount(which[chosen], times[chosen], len(self.tops)).astype(int)


def _fill(left: np.ndarray, longest: list[int], size: int) -> list[int]:
    """Take pieces for one sequence out of ``left`` (pieces by length): for each entry
    of ``longest`` the longest that is no longer, then what fits into the rest."""
    items, room = [], size
    for most in longest[:-1]:
        if len(fits := np.flatnonzero(left[: min(most, room) + 1])):
            items.append(int(fits[-1]))
            left[items[-1]] -= 1
            room -= items[-1]
    while len(fits := np.flatnonzero(left[: room + 1])):
        items.append(int(fits[-1]))
        left[items[-1]] -= 1
        room -= items[-1]
    return items


def program(left: np.ndarray, size: int, classes: int = 200, rest: float = 0.05) -> list[Combination]:
    """Combinations by the linear program, for all pieces but a small ``rest``.

    ``left`` has the number of pieces by length; those placed are taken out. The first
    rounds only find the prices. The rounds after them go on with these prices and
    place pieces, so that no class runs out before the others.
    """
    lengths = np.flatnonzero(left)[::-1]
    counts = left[lengths]
    share = (np.cumsum(counts) - counts) * classes // max(1, counts.sum())
    first = np.flatnonzero(np.diff(share, prepend=-1)) if len(lengths) > classes else np.arange(len(lengths))
    if not len(first):
        return []
    prices = _Prices(lengths[first], np.add.reduceat(counts, first).astype(float), size)
    class_of = np.zeros(size + 1, int)
    class_of[lengths] = np.searchsorted(first, np.arange(len(lengths)), "right") - 1
    out: list[Combination] = []
    tokens, seen = (prices.counts * prices.tops).sum(), 0.0
    while left.sum() > rest * counts.sum():
        finding = seen < 2 * tokens
        chosen = prices.combination(prices.counts if finding else np.add.reduceat(left[lengths], first))
        used = chosen > 0
        amount = float((prices.counts[used] / chosen[used]).min())
        if finding:
            prices.covered += amount * chosen / prices.counts
            seen += amount * (chosen * prices.tops).sum()
            continue
        longest, uses = np.repeat(prices.tops, chosen).tolist(), max(1, int(amount / 2))
        while uses and len(items := _fill(left, longest, size)):
            same = 1 + min(uses - 1, *(int(left[n]) // k for n, k in Counter(items).items()))
            for n in items:
                left[n] -= same - 1
                prices.covered[class_of[n]] += same / prices.counts[class_of[n]]
            out.append((tuple(items), same))
            uses -= same
    return out


def combine(histogram: dict[int, int], size: int) -> list[Combination]:
    """Combinations that hold every piece of the histogram exactly once.

    Among few pieces, whole numbers of sequences differ from the linear program's
    fractions by more than it gains. There larger shares, up to all, are also left to
    best fit, and the fewest sequences win.
    """
    rests = (0.05, 0.2, 0.5, 1.0) if sum(histogram.values()) < FEW_PIECES else (0.05,)
    return min((_combine(histogram, size, rest) for rest in rests), key=lambda found: sum(uses for _, uses in found))


def _combine(histogram: dict[int, int], size: int, rest: float) -> list[Combination]:
    left = np.zeros(size + 1, np.int64)
    for n, count in histogram.items():
        left[n] = count
    out: list[Combination] = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    open_: dict[int, list[Combination]] = defaultdict(list)  # by room left
    for items, uses in program(left, size, rest=rest):
        open_[size - sum(items)].append((items, uses))
    rooms = np.zeros(size + 1, bool)
    rooms[[r for r, x in open_.items() if x]] = True
    for n in np.flatnonzero(left)[::-1].tolist():
        count = int(left[n])
        while count:
            fits = np.flatnonzero(rooms[n:])
            if len(fits):
                room = n + int(fits[0])
                items, uses = open_[room].pop()
                rooms[room] = bool(open_[room])
            else:  # as many new sequences as these pieces fill
                room, items, uses = size, (), max(1, count // (size // n))
            each = min(room // n, max(1, count // uses)) if not items else 1
            used = min(uses, count // each)
            if used < uses and items:
                open_[room].append((items, uses - used))
                rooms[room] = True
            open_[room - each * n].append(((*items, *[n] * each), used))
            rooms[room - each * n] = True
            count -= used * each
    return out + [x for group in open_.values() for x in group]


def places(combinations: list[Combination]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset: the pieces of that
    length from that rank on go to that offset of one sequence after another."""
    rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for items, uses in combinations:
        offset = 0
        for n in items:
            rows.append((n, rank[n], sequence, offset))
            rank[n] += uses
            offset += n
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """The token pieces of every document, each document closed by ``end_id``.

    Besides ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, a row
    has the task that cut it and its rank there among pieces of its length.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task = text_tokens(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
        for b in batches:
            rows = []
            for doc_id, ids in zip(b["doc_id"], tokens.ids(b["text"]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=columns)

    return map_documents(docs, cut, "piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    A null text is an empty document, which still has its end id. Only documents
    longer than ``size`` are cut. Returns a row per piece with its sequence and
    its offset there; a sequence has no gaps. Repeated rows are packed as often
    as they occur. The pieces are written once to the shared folder, so that
    texts are tokenised once and ranks stay the same if a task is run again.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "pieces")
    cut_pieces(docs, tokenizer, size).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = pieces.groupBy("task", "length").count()
    histogram = {r.length: r["sum(count)"] for r in counts.groupBy("length").sum("count").collect()}
    table = spark.sparkContext.broadcast(places(combine(histogram, size)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows, key = table.value, lambda n, r: n.astype(np.int64) * 2**48 + r
        at = np.searchsorted(key(rows[:, 0], rows[:, 1]), key(length.to_numpy(), rank.to_numpy()), "right") - 1
        return pd.DataFrame({"sequence_id": rows[at, 2] + rank.to_numpy() - rows[at, 1], "offset": rows[at, 3]})

    return (
        pieces.join(first, ["task", "length"])
        .withColumn("place", place("length", F.col("nth") + F.col("first")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
