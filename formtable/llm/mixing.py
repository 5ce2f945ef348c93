"""Mix sources to target weights without repeating any too often.

Each source gets words by its weight. One that would need more than the greatest
number of epochs is held there, and what it leaves is shared by weight among the
others, until none is above. Its documents are then taken whole as often as the
target holds the source, and a seeded share of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.llm.storage import numbered, stored
from formtable.llm.words import word_array
from formtable.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def water_level(sources: DataFrame, total: int, max_epochs: int) -> float:
    """Words for each unit of weight once sources above ``max_epochs`` are held, for ``sources(size, weight)``.

    The level only rises, and each round holds more sources, so it ends.
    """
    cap, level, held = F.col("size") * max_epochs, 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        now = sources.agg(F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
                          F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        if now[0] == held or not now[2]:
            return level
        held, level = now[0], (total - now[1]) / now[2]


def _cuts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source_no, cut)``: marks below ``cut`` hold about ``extra`` words of a source.

    A histogram over the first digits of the marks finds the bin that holds the
    boundary, a second one refines it.
    """
    at = sources.select("source_no", "extra", F.lit("").alias("bin"), F.lit(0).cast("long").alias("below"))
    for digits in (3, 6):
        own = F.substring("mark", 1, digits - 3) == F.col("bin")
        parts = (rows.join(at.select("source_no", "bin"), "source_no").where(own)
                 .groupBy("source_no", F.substring("mark", 1, digits).alias("part"))
                 .agg(F.sum("size").alias("size")))
        sofar = Window.partitionBy("source_no").orderBy("part")
        parts = parts.join(at.drop("bin"), "source_no").withColumn("end", F.col("below") + F.sum("size").over(sofar))
        # The first bin that reaches the boundary.
        at = stored(parts.where("end >= extra").groupBy("source_no").agg(
            F.min_by(F.struct("extra", F.col("part").alias("bin"), (F.col("end") - F.col("size")).alias("below"), "end"),
                     "part").alias("b")).select("source_no", "b.*"), "mixing-cuts")
    past = F.col("end") - F.col("extra") < F.col("extra") - F.col("below")
    return at.select("source_no", F.concat("bin", F.when(past, "g").otherwise("")).alias("cut"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document: ``(sources, rows)``.

    ``rows`` has ``docs`` with ``size`` (words) and ``copies``; ``sources`` has each
    source's size and target in words. Sources in code point order, null last, get
    ``weights`` in turn; all targets together are as large as all sources. Rows that
    repeat both id and text are taken alike. The same rows and seed give the same mix.
    """
    size = F.size(word_array(F.col(text_col))).cast("long")
    mark = F.lpad(F.hex(F.xxhash64(F.lit(seed), id_col, text_col)), 16, "0")
    rows = stored(docs.select(F.col(source_col).alias("source"), size.alias("size"), mark.alias("mark")), "mixing-rows")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = numbered(sources, [], [F.col("source").asc_nulls_last()], "source_no", "mixing-sources")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", turn)
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = water_level(sources.withColumnRenamed("source_size", "size"), total, max_epochs)
    target = F.least(F.col("source_size") * float(max_epochs), F.col("weight") * F.lit(float(level)))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("target", target).withColumn("whole", F.floor(epochs)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size"))

    same = _same_source("source")
    numbers = stored(sources, "mixing-targets")
    keyed = rows.join(numbers.select(F.col("source").alias("_source"), "source_no"), same).select("source_no", "size", "mark")
    sources = stored(numbers.join(_cuts(keyed, numbers), "source_no", "left"), "mixing-plan")
    plan = sources.select(F.col("source").alias("_source"), F.col("whole").alias("_whole"), F.col("cut").alias("_cut"))
    copies = F.col("_whole") + F.coalesce(mark < F.col("_cut"), F.lit(False)).cast("long")
    mixed = docs.join(plan, _same_source(source_col)).withColumns({"size": size, "copies": copies})
    return sources, mixed.drop("_source", "_whole", "_cut")


def _same_source(source_col: str) -> Column:
    return F.col(source_col).eqNullSafe(F.col("_source"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document, in words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sources, mixed = mix_sources(docs)
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return mixed.join(sources, _same_source("source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
