"""Find and remove passages of benchmark items in documents.

Both sides are reduced to lower-case words.  Every window of ten consecutive
item words is hashed into a table that is sent to all tasks; every window of
document words is looked up there, and the words of both are compared where
hashes agree.  All of it runs on column functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import stored
from sensorlake.operators.enrich import small_enough_to_broadcast
from sensorlake.session import table_path, use_utc

#: Consecutive words that a document must share with an item; shorter items count as a whole.
WINDOW_WORDS = 10
#: Words are made of ASCII letters and digits and of everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
AFTER_WORD = r"(?<=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"


def lower_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; none for null."""
    parts = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda word: word != "")


def _windows(words: Column, size: int) -> Column:
    """Start, size and hash of every ``size`` consecutive words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    hashed = F.transform(starts, lambda at: F.struct(
        at.alias("start"), F.lit(size).alias("size"), F.xxhash64(F.slice(words, at + 1, size)).alias("hash")))
    return F.coalesce(hashed, F.array().cast("array<struct<start:int,size:int,hash:bigint>>"))


def _passage(words: str, start: str, size: str) -> Column:
    return F.array_join(F.slice(words, F.col(start) + 1, F.col(size)), " ")


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items (item_id, text): hash, size, passage, and the ids of the items that hold it."""
    words = items.select(F.col("item_id").cast("string"), lower_words(F.col("text")).alias("words"))
    sizes = [_windows(F.col("words"), size) for size in range(1, window + 1)]
    own = F.when(F.size("words") >= window, sizes[-1])
    for size, windows in enumerate(sizes[:-1], 1):
        own = own.when(F.size("words") == size, windows)
    each = words.select("item_id", "words", F.inline(own))
    held = each.select("item_id", "hash", "size", _passage("words", "start", "size").alias("passage"))
    return held.groupBy("hash", "size", "passage").agg(F.collect_set("item_id").alias("item_ids"))


def shared_passages(documents: DataFrame, items: DataFrame, keep: list[str] | None = None,
                    window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``document`` (its ``keep`` columns, or all), n_words, hit_words and item_ids.

    ``hit_words`` are the places, from 0, of the words inside any window that
    an item shares; ``item_ids`` are those items, each once.  Null and empty
    texts have no words and no hits; repeated rows each get a row, and repeated
    item ids count as one item.  Items without an id mark words but are not listed.
    """
    passages = stored(item_windows(items, window), "item_windows")
    sizes = sorted(row[0] for row in passages.select("size").distinct().collect())
    wanted = passages.select(F.col("hash").alias("item_hash"), F.col("size").alias("item_size"), "passage", "item_ids")
    if small_enough_to_broadcast(passages):
        wanted = F.broadcast(wanted)

    document = F.struct(*[F.col(f"`{name}`") for name in (documents.columns if keep is None else keep)])
    texts = documents.select(document.alias("document"), F.monotonically_increasing_id().alias("row"),
                             lower_words(F.col("text")).alias("words"))
    # One more entry stands for the document itself, so that those without a hit stay.
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("size"), F.xxhash64("row").alias("hash")))
    windows = F.concat(itself, *[_windows(F.col("words"), size) for size in sizes])
    each = texts.select("document", "row", "words", windows.alias("windows"))
    # An outer generator, as Spark would hash all windows twice to leave out texts without any.
    each = each.select("document", "row", "words", F.inline_outer("windows"))
    found = each.join(wanted, (F.col("hash") == F.col("item_hash")) & (F.col("size") == F.col("item_size")), "left")
    found = found.filter((F.col("size") == 0) | (_passage("words", "start", "size") == F.col("passage"))).select(
        "row", "start", "size", "item_ids",
        F.when(F.col("size") == 0, F.struct("document", F.size("words").alias("n_words"))).alias("whole"))

    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    begin = F.greatest("start", F.max(end).over(earlier))
    added = found.withColumn("added", F.when((F.col("size") > 0) & (end > begin), F.sequence(begin, end - 1)))
    merged = added.groupBy("row").agg(
        F.max("whole").alias("whole"),
        F.flatten(F.collect_list("added")).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )
    return merged.select("whole.document", "whole.n_words", "hit_words", "item_ids")


def clean_documents(documents: DataFrame, items: DataFrame, whole: bool = True, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without those that share a window with an item, or, unless ``whole``, without the shared words.

    Words go together with what stands between them and the word before.  All columns stay.
    """
    found = shared_passages(documents, items, window=window)
    if whole:
        return found.filter(F.size("hit_words") == 0).select("document.*")
    pieces = F.split("document.text", AFTER_WORD)
    left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "hit_words")
    cut = F.array_join(F.transform(left, lambda at: F.get(pieces, at)), "")
    text = F.when(F.size("hit_words") > 0, cut).otherwise(F.col("document.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``, how many of its words stand in passages of ``benchmark``, and of which items."""
    use_utc(spark)
    documents, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    found = shared_passages(documents, items, keep=["doc_id"])
    listed = F.array_join(F.array_sort("item_ids"), ",")
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
