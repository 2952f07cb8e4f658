"""Benchmark decontamination: find the benchmark passages that documents contain.

A prefix-filtered set join in built-in functions only. Each benchmark item is cut into windows
of consecutive words. A document that contains a window contains its rarest word, so that one
word is the window's whole prefix: word occurrences are joined with it, the word's place fixes
where the window would start, starts outside the document are dropped, and the words there
are compared one by one. Rarity is the word's count in all documents; a window with a word
that no document has is out at once.

Words are runs of letters and digits, A-Z in lower case; any character beyond ASCII counts
as a letter. Null, empty and wordless texts, on either side, match nothing. Items that share
an id count once; an item without an id marks words but is not listed. Documents without an
id are counted but not judged. Repeated rows are each answered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import broadcast_parts
from tessera.llm.scratch import Scratch
from tessera.sources.tables import read_table

#: What separates words: ASCII characters that are neither letters nor digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone; ``lower`` would change other alphabets too."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(item, window)``: each item's runs of ``size`` words; a shorter item is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item"), lower_ascii(F.col(text_col)).alias("text"))
    words = words.select("item", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), F.lit(size)).alias("window")).distinct())


def _union(parts: list[DataFrame], like: DataFrame, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else like.sparkSession.createDataFrame([], schema)


def contained_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(id, start, window)`` for each place where a document ``(id, text)`` has a window."""
    id_type = docs.schema["id"].dataType.simpleString()
    tokens = docs.select("id", words_of(F.col("text")).alias("words")).select(
        "id", "words", F.posexplode_outer("words").alias("place", "raw")).withColumn("token", lower_ascii(F.col("raw")))
    vocabulary = windows.select(F.explode("window").alias("token")).distinct()
    counts = _union([tokens.select("token").join(part, "token").groupBy("token").agg(F.count("*").alias("n"))
                     for part in broadcast_parts(vocabulary, "token")], docs, "token string, n long")

    placed = windows.select("window", F.posexplode("window").alias("offset", "token"))
    prefixes = (placed.join(counts, "token").groupBy("window")
                .agg(F.count("*").alias("known"), F.min(F.struct("n", "token", "offset")).alias("rarest"))
                .where(F.col("known") == F.size("window")).select("window", "rarest.token", "rarest.offset"))
    start = F.col("place") - F.col("offset")
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    # Compared as joined text: a lambda would leave generated code, which copies ``words`` for each word.
    same = lower_ascii(F.array_join(F.slice("words", start + 1, F.size("window")), " ")) == F.array_join("window", " ")
    found = [tokens.join(part, "token").where(inside).where(same).select("id", start.alias("start"), "window")
             for part in broadcast_parts(prefixes, "window")]
    return _union(found, docs, f"id {id_type}, start int, window array<string>")


def contamination(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str,
                  size: int = 13) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for each row: its words, those under any item window,
    and the items concerned, sorted as strings."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    listed = scratch.save(item_windows(items, item_id, item_text, size), "windows")
    hits = scratch.save(contained_windows(rows.where("id is not null"), listed.select("window").distinct()), "hits")

    covered = F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    words = (hits.groupBy("id").agg(F.collect_set(F.struct("start", F.size("window").alias("length"))).alias("places"))
             .select("id", F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit")))
    named = (hits.select("id", "window").distinct().join(listed, "window")
             .groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items")))
    total = rows.select("id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (total.join(words, "id", "left").join(named, "id", "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up a twentieth of it."""
    found = contamination(read_table(spark, folder, "documents"), "doc_id", "text",
                          read_table(spark, folder, "benchmark"), "item_id", "text")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
