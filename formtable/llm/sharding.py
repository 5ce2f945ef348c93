"""Deal documents into shards of nearly equal bytes, by a histogram sort.

Documents are ordered by a key. A first histogram counts the exact bytes below
evenly spaced keys; bins that hold a shard's boundary are counted again in finer
steps until each boundary is near enough to its place. Then the rows move once,
already in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtable.llm.storage import numbered, stored
from formtable.sources.tables import read_table

TOLERANCE = 0.001  # of a shard's size
GROUP_TOLERANCE = 0.01  # of a shard's size, to keep equal texts together
TEXT_DIGITS = 16
DIGITS = 3  # hexadecimal digits by which a round refines the bins: 4,096 bins for each boundary


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """Keys at which the shards after the first begin, for ``keyed(key, size)``.

    ``key`` is a unique string of hexadecimal digits; the first ``TEXT_DIGITS`` are the
    same for equal texts. Each round brings at most ``shards`` times 4,096 counts to
    the driver.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    splitters: dict[int, str] = {}
    inside = {i: ("", 0) for i in range(1, shards)}  # boundary -> bin that holds it, bytes below that bin
    depth = 0
    while inside and total:
        part = keyed.where(F.substring("key", 1, depth).isin(sorted({p for p, _ in inside.values()})))
        depth = min(depth + DIGITS, TEXT_DIGITS) if depth < TEXT_DIGITS else depth + DIGITS
        bins = (part.groupBy(F.substring("key", 1, depth).alias("bin"))
                .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).orderBy("bin").collect())
        for i, (prefix, below) in list(inside.items()):
            wanted = total * i / shards
            for b in (b for b in bins if b["bin"].startswith(prefix)):
                if below + b["size"] >= wanted:
                    break
                below += b["size"]
            before, after = wanted - below, below + b["size"] - wanted
            near = max(tolerance, GROUP_TOLERANCE) if depth == TEXT_DIGITS else tolerance
            if min(before, after) <= near * total / shards or b["rows"] == 1:
                splitters[i] = b["bin"] if before <= after else b["bin"] + "g"  # g comes after every digit
                del inside[i]
            else:
                inside[i] = (b["bin"], below)
    return [splitters[i] for i in sorted(splitters)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                   size_col: str | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard without gaps.

    Shards differ by little more than ``TOLERANCE`` or one document. A document's
    size is the UTF-8 bytes of its text plus 1, or ``size_col``. Equal texts stand
    next to each other, and a boundary parts them only if they are too many for one
    side (``GROUP_TOLERANCE``). Columns of ``docs`` that are already called shard or
    slot are replaced.
    """
    size = F.col(size_col) if size_col else F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    digits = [F.lpad(F.hex(F.xxhash64(c)), TEXT_DIGITS, "0") for c in (text_col, id_col)]
    # The row's number tells rows apart that repeat both; it is stored, so that it stays.
    row = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    keyed = stored(docs.select(size.cast("long").alias("size"), F.concat(*digits, row).alias("key"),
                               F.struct(*docs.drop("shard", "slot").columns).alias("doc")), "shard-keys", "zstd")
    splitters = find_splitters(keyed.select("key", "size"), shards)
    shard = sum([(F.col("key") >= s).cast("int") for s in splitters], F.lit(0))
    placed = numbered(keyed.select("key", "doc", shard.alias("shard")), ["shard"], ["key"], "slot", "shards")
    return placed.select("doc.*", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of all documents, with sizes and checksums of the texts in the stored shards."""
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
