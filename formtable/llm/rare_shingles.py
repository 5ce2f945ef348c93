"""Which groups of shingle sets can still hold a similar pair, told by their rarest shingles.

Texts that only share boilerplate have many shingles in common, but not their rare
ones. Put the shingles of two similar sets in one order, rarest first: then some
shingle stands near the front of both. How near follows from the threshold alone, so
no similar pair is lost, whatever the order. Frequencies only make the order useful,
and a table of hashed counts of fixed size is enough for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtable.llm.shingles import shingle_set
from formtable.llm.storage import stored

SLOTS = 1 << 20  # hashed counts: at most 8 MB go to each task


def _slots(members: np.ndarray) -> np.ndarray:
    return (members % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(held, _slots(shingle_set(text.as_py(), width)), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["slot", "held"])
    return run


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all ``texts`` fall in each slot: never less than a shingle's own count."""
    counts = texts.select("text").mapInArrow(_slot_counts(width), "slot long, held long")
    counts = counts.groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    frequencies = np.zeros(SLOTS, np.int64)
    frequencies[counts.column("slot").to_numpy()] = counts.column("held").to_numpy()
    return frequencies


def front_lengths(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's first shingles to look at: as the smaller set of a pair, and as any.

    A similar pair shares ``percent`` % of the larger set, and ``2 * percent / (100 + percent)``
    of the smaller one, so with fewer than that left behind the front, the fronts must meet.
    """
    return size + 1 + -2 * percent * size // (100 + percent), size + 1 + -percent * size // 100


def _fronts(width: int, percent: int, frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, near, lengths = [np.empty(0, np.uint64)], [np.empty(0, bool)], []
            for text in batch.column("text"):
                members = shingle_set(text.as_py(), width)
                held = frequencies.value[_slots(members)]
                short, long = front_lengths(len(members), percent)
                front = np.lexsort((members, held))[:long]
                common = held[front] > 1  # the others stand in this set alone
                keys.append(members[front][common])
                near.append((np.arange(len(front)) < short)[common])
                lengths.append(len(keys[-1]))
            row = np.repeat(np.arange(len(lengths)), lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(row)), batch.column("known").take(pa.array(row)),
                 pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(near))],
                names=["node", "known", "key", "near"])
    return run


def possible_links(texts: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``(node, known)`` and ``(a, b)``: sets that may be similar to one of another group, and such groups.

    ``texts`` has ``(node, known, text)``, where ``known`` is the group that a set is in so far.
    Links ``(a, b)`` join all groups between which a similar pair is possible.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, width))
    keys = stored(texts.select("node", "known", "text").mapInArrow(
        _fronts(width, percent, frequencies), "node long, known long, key long, near boolean"), "rare-shingles")
    shared = keys.groupBy("key").agg(F.min("known").alias("hub"), F.max("known").alias("last"),
                                     F.bool_or("near").alias("near")).where("hub < last and near")
    met = stored(keys.select("node", "known", "key").join(shared.select("key", "hub"), "key")
                 .select("node", "known", "hub").distinct(), "shared-rare-shingles")
    return (met.select("node", "known").distinct(),
            met.where("known > hub").select(F.col("known").alias("a"), F.col("hub").alias("b")).distinct())
