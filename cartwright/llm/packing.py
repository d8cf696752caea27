"""Pack pieces of text into as few training sequences as possible.

Only lengths matter for packing, and there are at most as many as a sequence has places. So the
packing is worked out for the table of lengths: how often to use which pattern of lengths. That
is a linear program with a column for every pattern. Multiplicative weights solve it: lengths
that are still badly covered weigh more, and a knapsack finds the pattern worth most at the
current weights. The fractional counts are rounded down, and what they leave over goes where it
fits best, longest first.

Spark then numbers the pieces of each length, and each number has its place in a pattern.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 400


@dataclass(frozen=True)
class Pattern:
    """``copies`` sequences that each hold ``content``: pairs of a length and how often it occurs."""

    content: tuple[tuple[int, int], ...]
    copies: int


def best_pattern(lengths: np.ndarray, worth: np.ndarray, room: int) -> Counter:
    """The lengths worth most together that fit into ``room``; ``lengths`` ascend."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), "right")
    for c in range(1, room + 1):
        best[c] = best[c - 1]
        if k := fitting[c]:
            total = best[c - lengths[:k]] + worth[:k]
            i = int(total.argmax())
            if total[i] > best[c]:
                best[c], last[c] = total[i], i
    found, c = Counter(), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            found[int(lengths[last[c]])] += 1
            c -= int(lengths[last[c]])
    return found


def fractional_packing(lengths: np.ndarray, counts: np.ndarray, room: int, rounds: int = ROUNDS) -> dict[tuple, float]:
    """How often to use which pattern, so that every length is covered about as often as it occurs."""
    covered, used = np.zeros(len(lengths)), Counter()
    volume = (lengths * counts).sum() / room
    step = volume / rounds
    index = {int(n): i for i, n in enumerate(lengths)}
    for _ in range(rounds):
        short = 1 - covered / counts
        worth = lengths / room * np.exp(4 * (short - short.max()))
        pattern = best_pattern(lengths, worth, room)
        at, times = np.array([index[n] for n in pattern]), np.array(list(pattern.values()))
        amount = min(step, float((np.maximum(counts[at] - covered[at], 0.02 * counts[at]) / times).min()))
        covered[at] += amount * times
        used[tuple(sorted(pattern.items(), reverse=True))] += amount
    return used


def best_fit(lengths: np.ndarray, counts: np.ndarray, room: int) -> list[Pattern]:
    """Place the longest first, each where it leaves the least room; equal sequences are handled together."""
    open_: dict[int, list[tuple[tuple, int]]] = {}
    for length, count in sorted(zip(lengths.tolist(), counts.tolist()), reverse=True):
        while count:
            free = min((f for f in open_ if f >= length), default=None)
            if free is None:
                each = min(room // length, count)
                content, copies, free = (), count // each, room
            else:
                content, copies = open_[free].pop()
                each = min(free // length, count)
                taken = min(copies, count // each)
                if taken < copies:
                    open_[free].append((content, copies - taken))
                if not open_[free]:
                    del open_[free]
                copies = taken
            open_.setdefault(free - each * length, []).append((content + ((length, each),), copies))
            count -= each * copies
    return [Pattern(content, copies) for groups in open_.values() for content, copies in groups]


def plan(histogram: dict[int, int], room: int) -> list[Pattern]:
    """Patterns that together hold each length exactly as often as ``histogram`` says."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    left, patterns = dict(histogram), []
    for content, amount in sorted(fractional_packing(lengths, counts, room).items(), key=lambda item: -item[1]):
        copies = min(int(amount), *(left[n] // times for n, times in content))
        if copies:
            patterns.append(Pattern(content, copies))
            for n, times in content:
                left[n] -= times * copies
    return patterns + best_fit(lengths, np.array([left[n] for n in lengths.tolist()]), room)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first number, first sequence, copies, offset), sorted by length and number."""
    rows, numbers, sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, times in pattern.content:
            rows.append((length, numbers[length], sequence, pattern.copies, offset))
            numbers[length] += times * pattern.copies
            offset += times * length
        sequence += pattern.copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset, the place of each in a sequence of at most ``room`` tokens.

    ``pieces`` holds doc_id, piece and length (from 1 to ``room``) and any other columns, which
    are kept; those called number, range or place are replaced. It is read more than once, so it
    should be a stored table. Pieces in a sequence follow each other without gaps. The table of
    lengths, at most ``room`` rows, is all that reaches the driver. An empty table stays empty.
    """
    kept = [c for c in pieces.columns if c not in ("number", "range", "place", "before")]
    pieces = pieces.select(*kept)
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {int(r.length): int(r.n) for r in counts.collect()}
    if histogram and not 0 < min(histogram) <= max(histogram) <= room:
        raise ValueError(f"lengths must lie between 1 and {room}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan(histogram, room)))

    # A length is numbered in about sqrt(n) ranges, so a common one does not meet in one task.
    ranges = F.create_map(*[F.lit(x) for n, c in histogram.items() for x in (n, int(c**0.5) + 1)]) if histogram else F.create_map(F.lit(1), F.lit(1))
    dealt = pieces.withColumn("range", F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(ranges, F.col("length").cast("int"))))
    earlier = Window.partitionBy("length").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "range").count()
    starts = sizes.select("length", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "range").orderBy(*[c for c in kept if c != "length"])
    numbered = dealt.withColumn("number", F.row_number().over(order) - 1).join(starts, ["length", "range"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for length, number in parts:
            length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
            row = table[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            turn = number - row[:, 1]
            yield pd.DataFrame({"sequence_id": row[:, 2] + turn % row[:, 3], "offset": row[:, 4] + turn // row[:, 3] * length})

    found = numbered.withColumn("place", place(F.col("length").cast("long"), (F.col("before") + F.col("number")).cast("long")))
    return found.select(*kept, "place.sequence_id", "place.offset")
