"""Group documents whose word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; a group is what links reach. The steps:

1. One pass over the texts hashes each set to a fingerprint and a few band keys
   (MinHash), chosen so that a linked pair misses every common key with a
   probability below ``MISSED``.
2. Equal sets collapse to one row, so copies cost nothing from here on. Sets that
   share keys, directly or through others, form a neighbourhood; no link leaves one.
3. Neighbourhoods are packed into cells of bounded size, and a signature tree
   per cell finds the similar pairs. A neighbourhood too large for a cell is
   spread over several, and a few of its sets stand in all of them as seeds. What
   the seeds have not joined is then compared again, but only where sets share rare
   shingles: texts that have no more than boilerplate in common do not meet.
4. Links join sets into groups; each document takes its group's least id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.llm.components import components
from formtable.llm.rare_shingles import possible_links
from formtable.llm.shingles import mixed, shingle_set
from formtable.llm.signature_tree import SignatureTree, linked
from formtable.llm.storage import stored
from formtable.sources.tables import read_table

MISSED = 1e-9
BAND_ROWS = 4
CELL_SHINGLES = 1_500_000
LEAST_WEIGHT = 512  # a leaf's bitmap takes memory too, however small the set
SEEDS = 16  # sets of a large neighbourhood that every cell of it holds
MULTIPLIERS = 4096  # shingles hashed at once


def band_count(percent: int) -> int:
    """Bands needed for a pair just at the threshold to share one, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def band_keys(members: np.ndarray, bands: int) -> np.ndarray:
    """One key per band, each from the least values of ``BAND_ROWS`` hash functions."""
    factors = mixed(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(members), MULTIPLIERS):
        part = members[None, at:at + MULTIPLIERS] * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, BAND_ROWS).T:
        keys = mixed(keys + row)
    return keys.view(np.int64)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a document's id and text; only repeated rows share one."""
    return F.xxhash64(id_col, text_col)


def _signatures(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys, ends = [], [], [], [0]
            for text in batch.column("text"):
                members = shingle_set(text.as_py(), width)
                sizes.append(len(members))
                prints.append(int(np.bitwise_xor.reduce(mixed(members), initial=0).astype(np.uint64).view(np.int64)))
                if len(members):
                    keys.append(band_keys(members, bands))
                ends.append(ends[-1] + bands * bool(len(members)))
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))],
                names=["row", "id", "n_shingles", "print", "keys"])
    return run


def _links_in_cell(width: int, percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["side", "area", "n_shingles", "node"])
        nodes = cell["node"].to_numpy()
        known = np.unique(cell["known"].to_numpy(), return_inverse=True)[1]
        sets = [shingle_set(text, width) for text in cell["text"]]
        split = int((cell["side"] == 0).sum())
        if 0 < split < len(nodes):
            found = linked(SignatureTree(sets[:split]), SignatureTree(sets[split:]), percent, known)
        else:
            tree = SignatureTree(sets)
            found = linked(tree, tree, percent, known)
        return pd.DataFrame({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]}, dtype="int64")
    return run


def _parts(weight: Column) -> Column:
    return F.ceil(weight / CELL_SHINGLES).cast("int")


def _share(parts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def _shared_cell(cells: int) -> Column:
    return F.concat_ws(":", F.lit("shared"), F.pmod(F.xxhash64("area"), F.lit(cells)))


def _first_cells(members: DataFrame) -> DataFrame:
    """Place ``(node, area, n_shingles, weight)`` in a ``cell``.

    Whole small areas share cells. A large area has several, with its seeds in each.
    """
    areas = members.groupBy("area").agg(F.sum("weight").alias("held"))
    total = areas.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    shared = max(1, math.ceil(2 * total / CELL_SHINGLES))
    placed = members.join(areas.select("area", _parts(F.col("held")).alias("parts")), "area")
    small = placed.where("parts = 1").withColumn("cell", _shared_cell(shared))
    large = placed.where("parts > 1")
    order = Window.partitionBy("area").orderBy(F.xxhash64("node"), "node")
    seeds = large.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SEEDS).drop("_n")
    seeds = seeds.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    large = large.withColumn("part", _share(F.col("parts"))).union(seeds)
    large = large.withColumn("cell", F.concat_ws(":", "area", "part")).drop("part")
    return small.union(large).withColumns({"side": F.lit(0), "known": F.col("node")})


def _open_members(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets of the large areas that ``groups(node, component)`` leaves in several groups, and their group."""
    members = cells.where("parts > 1").select("node", "area", "n_shingles", "weight").distinct().join(
        groups, "node", "left").withColumn("known", F.coalesce("component", "node"))
    several = members.groupBy("area").agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a < b")
    return members.join(several, "area", "left_semi").select("node", "n_shingles", "weight", "known")


def _further_cells(members: DataFrame) -> DataFrame:
    """Place ``(node, area, n_shingles, weight, known)`` so that all groups of an area meet.

    Whole small areas share cells. A large area is cut into shares that meet in pairs; its
    largest group is not compared with itself again.
    """
    held = members.groupBy("area", "known").agg(F.sum("weight").alias("weight"))
    areas = held.groupBy("area").agg(F.max(F.struct("weight", "known")).alias("main"), F.sum("weight").alias("all"))
    areas = stored(areas.select("area", "all", F.col("main.known").alias("main"), _parts(F.col("main.weight")).alias("mains"),
                                _parts(F.col("all") - F.col("main.weight")).alias("others")), "further-areas")
    shared = max(1, math.ceil(2 * (areas.where(F.col("all") <= CELL_SHINGLES).agg(F.sum("all")).first()[0] or 0)
                              / CELL_SHINGLES))
    placed = members.join(areas, "area").withColumn("is_main", F.col("known") == F.col("main"))
    small = placed.where(F.col("all") <= CELL_SHINGLES).select(
        "node", "area", "n_shingles", "known", _shared_cell(shared).alias("cell"), F.lit(0).alias("side"))
    part = F.when(F.col("is_main"), _share(F.col("mains"))).otherwise(F.col("mains") + _share(F.col("others")))
    met = F.sequence(F.when(F.col("is_main"), F.col("mains")).otherwise(0), F.col("mains") + F.col("others") - 1)
    large = placed.where(F.col("all") > CELL_SHINGLES).withColumn("part", part).withColumn("other", F.explode(met))
    cell = F.concat_ws(":", "area", F.least("part", "other"), F.greatest("part", "other"))
    return small.union(large.select("node", "area", "n_shingles", "known", cell.alias("cell"),
                                    (F.col("part") > F.col("other")).cast("int").alias("side")))


def _links(texts: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)``: enough links between the sets of each cell to join what belongs together."""
    cells = cells.select("node", "area", "n_shingles", "known", "cell", "side")
    # The cells grow with the documents, so they are never sent whole to every task. Seeds and
    # repeated rows come twice; once dealt by cell, they meet without another shuffle.
    return (texts.join(cells.hint("merge"), texts["row"] == cells["node"]).repartition("cell").dropDuplicates(["cell", "node"])
            .groupBy("cell").applyInPandas(_links_in_cell(width, percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, row, is_first)`` for each row of ``docs``.

    Documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets
    of ``width``-word shingles. ``component_id`` is the least id that links
    reach. ``row`` is the document's ``row_key``, and ``is_first`` marks the one
    document of each group that has the least id. A null or blank text has no
    shingles and no links. Rows that repeat an id are documents of their own;
    rows that repeat the text as well come out as often as they went in. A
    missing id is never the least one, unless a group has no other.
    """
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text"))
    bands = band_count(percent)
    signed = stored(rows.mapInArrow(_signatures(width, bands), "row long, id long, n_shingles long, print long, "
                                                               "keys array<long>"), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    sets = stored(signed.where("n_shingles > 0").groupBy("print", "n_shingles").agg(first)
                  .withColumn("node", F.col("first.row")), "distinct-sets")

    keys = signed.join(sets.select("node"), F.col("row") == F.col("node"), "left_semi").select(
        F.col("row").alias("node"), F.explode("keys").alias("key"))
    keys = stored(keys, "band-keys")
    common = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = keys.join(common, "key").where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    areas = components(near).select("node", F.col("component").alias("area"))

    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")
    cells = stored(_first_cells(sets.select("node", "n_shingles", weight).join(areas, "node")), "cells")
    # Most texts have no near ones; those that do are set apart once, so later steps move no others.
    texts = stored(rows.select("row", "text").join(cells.select(F.col("node").alias("row")).distinct().hint("merge"),
                                                   "row", "left_semi"), "near-texts")
    links = stored(_links(texts, cells, width, percent), "links-in-cells")
    groups = components(links)
    members = stored(_open_members(cells, groups), "open-sets")
    if not members.isEmpty():
        apart = stored(texts.join(members.select(F.col("node").alias("row"), "known").hint("merge"), "row")
                       .dropDuplicates(["row"]).withColumnRenamed("row", "node"), "open-texts")
        nodes, possible = possible_links(apart, width, percent)
        areas = components(possible).select(F.col("node").alias("known"), F.col("component").alias("area"))
        members = members.join(nodes.select("node"), "node", "left_semi").join(areas, "known")
        further = stored(_further_cells(members), "further-cells")
        groups = components(links.union(_links(texts, further, width, percent)))

    sets = sets.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = sets.groupBy("group").agg(F.min("first").alias("least"))
    found = sets.join(least, "group").select("print", "n_shingles", "least")
    own = F.coalesce(F.col("row") == F.col("least.row"), F.lit(True))
    component = F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id"))
    return signed.drop("keys").join(found, ["print", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), "row", own.alias("is_first"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
