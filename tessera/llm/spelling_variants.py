"""Spelling variants: link each word of a corpus to its most frequent neighbour one edit away.

The words of one length are laid out in blocks, each with a bit-sliced index: for every position
and letter, a bitset of the block's words that have this letter there. Reading a query letter by
letter updates two bitsets at once, whatever the block holds: the words that agree so far, and
those that agree but for one error. The second looks one position to the left or right when
the block's words are shorter or longer by one letter. A block's words are in order of frequency,
so the best neighbour is the lowest bit, and only counts leave a block, never pairs of words.

Texts that are null, empty or without letters have no words. Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bounded import broadcast_if_small
from tessera.llm.scratch import Scratch

#: What stands between words: anything but Latin letters.
BETWEEN = r"[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a block, and queries that meet it in one task.
BLOCK = 1 << 16


class PositionIndex:
    """Bitsets over words of one length: which of them have a letter at a position."""

    def __init__(self, words: list[str]):
        self.length = len(words[0])
        letters = np.array(words, f"U{self.length}").view(np.uint32).reshape(len(words), self.length)
        self.none = np.zeros(-(-len(words) // 64), np.uint64)
        self.all = self._bits(np.ones(len(words), bool))
        self.sets = [{int(x): self._bits(column == x) for x in np.unique(column)} for column in letters.T]

    def _bits(self, chosen: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(self.none) * 8, np.uint8)
        bits = np.packbits(chosen, bitorder="little")
        packed[:len(bits)] = bits
        return packed.view("<u8")

    def having(self, position: int, letter: int) -> np.ndarray:
        return self.sets[position].get(letter, self.none) if 0 <= position < self.length else self.none

    def one_error(self, queries: list[str]) -> Iterator[np.ndarray]:
        """For each query of one length, the words exactly one edit away.

        Queries in alphabetical order share the work on common beginnings.
        """
        size = len(queries[0])
        shift = self.length - size
        agree, error = [self.all] * (size + 1), [self.none] * (size + 1)
        before = ""
        for query in queries:
            same = next((i for i, (a, b) in enumerate(zip(before, query, strict=False)) if a != b), len(before))
            for i in range(same, size):
                letter = ord(query[i])
                agree[i + 1] = agree[i] & self.having(i, letter)
                if shift == 0:  # another letter stands here
                    error[i + 1] = (error[i] & self.having(i, letter)) | (agree[i] ^ agree[i + 1])
                elif shift > 0:  # the word has a letter more
                    error[i + 1] = (error[i] | agree[i]) & self.having(i + 1, letter)
                else:  # the word lacks this letter
                    error[i + 1] = (error[i] & self.having(i - 1, letter)) | agree[i]
            before = query
            yield error[size] | agree[size] if shift > 0 else error[size]


def _neighbours(words: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """Count each query's neighbours in a block, and name the most frequent."""
    out = []
    if len(words) and len(queries):
        order = sorted(zip((-words["n"]).tolist(), words["word"].tolist(), strict=True))
        index = PositionIndex([word for _, word in order])
        asked = sorted(queries["query"].tolist())
        for query, near in zip(asked, index.one_error(asked), strict=True):
            lanes = np.flatnonzero(near)
            if len(lanes):
                lane = int(near[lanes[0]])
                n, word = order[int(lanes[0]) * 64 + (lane & -lane).bit_length() - 1]
                out.append((query, int(np.bitwise_count(near[lanes]).sum()), -n, word))
    return pd.DataFrame(out, columns=["word", "n_near", "form_n", "form"])


def word_counts(docs: DataFrame, text_col: str, length: int = 5, count: int = 3) -> DataFrame:
    """``(word, n)`` of words with at least ``length`` letters and ``count`` occurrences; A-Z in lower case."""
    words = docs.select(F.explode(F.split(F.translate(text_col, CAPITALS, CAPITALS.lower()), BETWEEN)).alias("word"))
    return (words.where(F.char_length("word") >= length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= count))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last. Each pass doubles the steps taken; counts double with each step, so passes are few."""
    roots = scratch.save(forms.select("word", F.col("form").alias("root")), "roots-0")
    step = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = scratch.save(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        scratch.drop(f"roots-{step - 1}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str, length: int = 5, count: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each word of the corpus.

    Words are near if they differ by one inserted, deleted or replaced letter. ``form`` is the
    near word with most occurrences (then the first in code-point order), if it has at least
    ``ratio`` (over 1) times as many as the word itself; ``root`` is where forms lead in the end.
    """
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    words = scratch.save(word_counts(docs, text_col, length, count), "words").withColumn("length", F.char_length("word"))
    sizes = words.groupBy("length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sizes = broadcast_if_small(scratch.save(sizes, "sizes"))
    # Words of a length form blocks; each meets the blocks of equal length and of one letter less or more.
    dealt = words.join(sizes, "length").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")).drop("blocks")
    met = dealt.withColumn("other", F.explode(F.array(*(F.col("length") + shift for shift in (-1, 0, 1)))))
    met = (met.join(sizes.withColumnRenamed("length", "other"), "other")
           .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    asking = met.select(F.col("word").alias("query"), *(F.col(x).alias(f"to_{x}") for x in ("other", "other_block", "length", "block")))
    near = met.groupBy("length", "block", "other", "other_block").cogroup(
        asking.groupBy("to_other", "to_other_block", "to_length", "to_block")).applyInPandas(_neighbours, "word string, n_near long, form_n long, form string")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = scratch.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "found")
    scratch.drop("words", "sizes")
    roots = _roots(found.where("form is not null"), scratch)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
