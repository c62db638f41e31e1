"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the
source's target size over its size.  These are summed up along the source,
from short to long documents, a random offset is added, and a document is
taken once for every whole number its share of the sum crosses.  The sums are
built from range partitions, so a source of any size is spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import map_texts, stored, text_bytes, word_spans
from sensorlake.session import table_path, use_utc

WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_COPIES = 3
SEED = 20
#: Random offsets drawn for each source; the one whose words come nearest to the target is used.
OFFSETS = 32


def sized(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words in each text, 0 for null."""

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        first = word_spans(*text_bytes(batch.column("text")))[2]
        columns = [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(first), pa.int64())]
        return pa.record_batch(columns, ["doc_id", "source", "size"])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return map_texts(narrow, counted, "doc_id long, source string, size long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to rows (source, source_size, ...), one per source.

    Sources in code point order, null last, take the weights in turn and share
    the total size by them.  Targets end at ``MAX_COPIES`` times their source's
    size; what is above goes to the others by weight.  All targets are then the
    smaller of that bound and one common level times the weight, and the level
    follows from running sums over the sources, ordered by bound per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*map(F.lit, weights))
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    bound = MAX_COPIES * F.col("source_size")
    rows = sources.withColumn("weight", F.element_at(cycle, turn.cast("int") + 1))
    ordered = everything.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    free = F.sum("source_size").over(everything) - F.sum(bound).over(everything) + F.sum(bound).over(later)
    rows = rows.withColumn("level", free / F.sum("weight").over(later))
    reached = F.when(bound / F.col("weight") >= F.col("level"), F.struct(F.row_number().over(ordered).alias("n"), "level"))
    rows = rows.withColumn("reached", reached).withColumn("level", F.min("reached").over(everything)["level"])
    # When every source reaches its bound there is no common level.
    target = F.least(bound.cast("double"), F.coalesce(F.col("level") * F.col("weight"), bound.cast("double")))
    return rows.withColumn("target", target).drop("weight", "level", "reached")


def _copies(place: Column, rate: Column, offset: Column) -> Column:
    """How many whole numbers the running sum crosses at the document in this place (from 1)."""
    crossed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return F.least(crossed, F.ceil(rate)).cast("long")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's), copies and taken (words, repeats counted).

    Sizes are in words.  Reruns agree.  Documents without words are taken like
    others of their source and add nothing; a source without words is not
    taken.  Repeated rows are sampled one by one.
    """
    order = [F.col("source").asc_nulls_first(), "size", "doc_id"]
    placed = sized(documents).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()), "sized_documents")
    placed = placed.withColumn("part", F.shiftright("at", 33))

    parts = placed.groupBy("source", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("words"), F.min("at").alias("first"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights).withColumnRenamed("source", "name")
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("name")))
    parts = stored(parts.select(F.col("source").alias("name"), F.col("part").alias("in_part"), "first", "before",
                                "source_size", "target"), "mix_parts")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    here = F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("in_part"))
    placed = placed.join(parts, here).withColumn("rate", rate)
    placed = placed.withColumn("place", F.col("before") + F.col("at") - F.col("first") + 1)

    def offset(k: int) -> Column:
        return F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed), F.lit(k)), F.lit(1 << 20)) / F.lit(1 << 20)

    def miss(k: int) -> Column:
        taken = F.sum(_copies(F.col("place"), F.col("rate"), offset(k)) * F.col("size"))
        return F.struct(F.abs(taken - F.first("target")).alias("miss"), F.lit(k).alias("k"))

    best = placed.groupBy("source").agg(F.least(*[miss(k) for k in range(OFFSETS)])["k"].alias("k"))
    best = best.select(F.col("source").alias("of_source"), F.element_at(F.array(*map(offset, range(OFFSETS))), F.col("k") + 1).alias("offset"))
    best = stored(best, "mix_offsets")
    placed = placed.join(best, F.col("source").eqNullSafe(F.col("of_source")))
    placed = placed.withColumn("copies", _copies(F.col("place"), F.col("rate"), F.col("offset")))
    return placed.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The documents as the mix takes them: each row as often as it has copies, all columns unchanged.

    Rows that share an id are all taken as often as the most taken of them.
    Documents without an id go by their text instead.
    """
    document = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document")
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "source"))
    plan = mix(documents.select(key.alias("doc_id"), "text", "source"), weights, seed)
    taken = plan.groupBy(F.col("doc_id").alias("taken_key")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    joined = documents.select(key.alias("key"), document).join(taken.hint("shuffle_hash"), F.col("key") == F.col("taken_key"))
    return joined.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table."""
    use_utc(spark)
    return mix(spark.read.parquet(table_path(tables_dir, "documents")))
