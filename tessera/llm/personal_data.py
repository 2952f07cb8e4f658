"""Personal data: find protected entities, and the words that give them away.

Entities are e-mail addresses, IP addresses, payment cards and phone numbers, found by
pattern and check. Removing them is not enough when the words around still tell who is meant,
so the corpus decides which words do. For a word t in the same text as an entity e,

    disclosure = log(p(t, e) / (p(t) p(e))) / log(1 / p(e)),

the share of the information about e that t carries: 1 when t occurs only with e, 0 when it
is as common elsewhere. Words at or over the threshold become spans of their own wherever they
stand, also in texts without e. Most entities are rare, so p(t, e) is an estimate drawn towards
p(t) p(e), the more so the less often t was seen. A word seen once, with an entity seen once,
discloses it in a corpus of a thousand texts. Copies of a text count once.

Built-in functions only. Offsets are code points, ends exclusive. Null texts have no spans.
Repeated rows and rows without an id are each answered.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import broadcast_if_small
from tessera.llm.scratch import Scratch
from tessera.sources.tables import read_table

#: Patterns of the kinds of entities, in the order in which spans at one place are listed.
#: Possessive repeats and the guards before the first character keep long runs linear; ``\G``
#: lets a match follow the previous one directly.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
             r"(?:(?=\.?[A-Za-z0-9-])[A-Za-z0-9.-])*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?=[\x20-]?[0-9])[0-9\x20-])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "word"]
#: What must be in a text for a pattern to match; much cheaper to look for.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]"}
BYTE_VALUE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A word is letters with their accents.
WORD = r"\p{L}[\p{L}\p{M}]*+"
#: Matches whose places are worked out together; appending to a long list one by one takes its length each time.
BLOCK = 32
#: Disclosing words that every executor can hold at once.
WORDS = 1_000_000

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(rf"^{BYTE_VALUE}(?:\.{BYTE_VALUE}){{3}}$")
    size = F.length(_digits(value))
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str, kind: int = 0) -> Column:
    """All matches of a pattern, as spans; what lies between them gives their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return _bound(F.aggregate(block, start, step), lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")))

    blocks = _bound(pieces, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda n: F.slice(all_, n * BLOCK + 1, BLOCK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.aggregate(blocks, start, block_step, lambda s: F.flatten(s["blocks"]))


def entity_spans(text: Column) -> Column:
    """Spans of all valid entities of a text, by start and kind."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(located(text, pattern, number), partial(_valid, kind))
        found.append(F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def _revealing(texts: DataFrame, scratch: Scratch, threshold: float, doubt: float) -> DataFrame:
    """The words that disclose an entity, from ``(row, text, spans)``."""
    same = F.xxhash64("text")
    copies = scratch.save(texts.groupBy(same.alias("same")).agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1"), "copies")
    total = float(texts.count() - (copies.agg(F.sum(F.col("n") - 1)).first()[0] or 0))
    once = (texts.join(broadcast_if_small(copies), same == F.col("same"), "left")
            .where("first is null or row = first").select("row", "text", "spans"))

    naming = once.where(F.size("spans") > 0)
    names = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"])))
    named = scratch.save(naming.select("row", F.explode(F.array_distinct(names)).alias("entity")), "named")
    # Entities of the same texts are disclosed by the same words, so they are looked at as one.
    entities = scratch.save(named.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                                        F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")), "named-together")
    groups = scratch.save(named.join(broadcast_if_small(entities), "entity").where(F.col("with_entity") < total)
                          .groupBy("row").agg(F.collect_set(F.struct("with_entity", "a", "b")).alias("groups")), "groups")
    both = (naming.join(broadcast_if_small(groups), "row").select("groups", F.explode(_words(F.col("text"))).alias("word"))
            .select("word", F.explode("groups").alias("group")).groupBy("word", "group").agg(F.count("*").alias("both")))
    # Disclosure reaches the threshold up to some number of texts with the word; the largest one decides.
    chance = F.col("group.with_entity") / F.lit(total)
    most = (F.col("both") + doubt * chance) / F.pow(chance, F.lit(1 - threshold)) - doubt
    limits = both.select("word", "both", most.alias("most")).where("most >= both").groupBy("word").agg(F.max("most").alias("most"))
    counts = once.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    return counts.join(limits, "word").where("with_word <= most").select("word")


def with_personal_spans(docs: DataFrame, text_col: str, threshold: float = 0.9, doubt: float = 1.0) -> DataFrame:
    """``(doc, spans)`` for each row, ``doc`` with all its columns: entities and disclosing words, by start and kind.

    ``threshold`` is the least disclosure, ``doubt`` the number of texts that the chance of meeting
    the entity counts for beside those that have the word. ``kind`` counts along ``KINDS``.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    found = scratch.save(docs.select(F.struct("*").alias("doc")).select("doc", F.monotonically_increasing_id().alias("row"), entity_spans(text).alias("spans")),
                         "entities")
    texts = found.select("row", text.alias("text"), "spans")
    revealing = scratch.save(_revealing(texts, scratch, threshold, doubt), "revealing")
    scratch.drop("copies", "named", "named-together", "groups")
    is_revealing = broadcast_if_small(revealing, WORDS)
    # Few texts have such words, and only theirs need places.
    having = scratch.save(texts.select("row", F.explode(_words(F.col("text"))).alias("word"))
                          .join(is_revealing, "word", "left_semi").select("row").distinct(), "having")
    words = (texts.join(broadcast_if_small(having), "row", "left_semi").select("row", F.explode(located(F.col("text"), WORD, len(PATTERNS))).alias("place"))
             .join(is_revealing, F.lower("place.value") == F.col("word"))
             .groupBy("row").agg(F.collect_list("place").alias("words")))
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return (found.join(scratch.save(words, "words"), "row", "left")
            .select("doc", F.when(F.col("words").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart))).alias("spans")))


def personal_spans(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.9, doubt: float = 1.0) -> DataFrame:
    """``(id, spans)`` for each row, as ``with_personal_spans`` finds them."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_personal_spans(rows, "text", threshold, doubt).select("doc.id", "spans")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities generalised to their kind, as in ``[email]``, and disclosing words removed.

    Where spans overlap, the first one stands for what they cover together.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in PATTERNS], F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
                      ).otherwise(F.struct(span["end"].alias("at"), F.concat(state["out"], gap, names[span["kind"]]).alias("out")))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = personal_spans(read_table(spark, folder, "documents"), "doc_id", "text")
    names = F.array(*map(F.lit, KINDS))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(PATTERNS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
