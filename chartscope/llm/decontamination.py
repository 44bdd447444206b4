"""Benchmark questions inside documents, also with other numbers, names or units.

Text becomes a template: numbers, names and units are replaced by a placeholder of their
type, everything else by lower-case words.  Template windows of documents are hash-joined
to those of the benchmark.  Windows that lie in line make an alignment.  Where it puts one
benchmark value against different document values, only windows with the most frequent of
these count: a long copy with one odd value is still found, a chance likeness is not.

A question too short or too full of numbers for such windows is looked for word for word,
with its values and operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartscope.llm.storage import checkpointed

WINDOW_WORDS = 5
# Words of a window that must be real words, so that tables of numbers match nothing.
LEAST_LITERAL = 3
# Share of a question's windows that must be found in the document.
LEAST_COVERAGE = 0.5
# Benchmark windows up to this number (about 40 MB) are sent to every executor.
BROADCAST_WINDOWS = 1_000_000

# Up to this length a question without windows is looked up whole, a longer one by its beginning first.
WHOLE_WORDS = 8

# Scripts without spaces: every character counts as a word.
_SPACELESS = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_PLAIN_WORD = rf"[0-9]+(?:[.,][0-9]+)*|[{_SPACELESS}]|(?:(?![0-9{_SPACELESS}])[\p{{L}}\p{{M}}\p{{N}}])+|[\p{{Sm}}*/^%-]"

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"

# Units of measure and money that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg lb oz t ml cl l s sec min h hr hrs hours minutes seconds days weeks months "
         "years meters metres miles feet inches grams kilograms pounds ounces liters litres dollars cents euros "
         "percent degrees").split()


def marked_words(text: Column) -> Column:
    """The text's words in lower case; numbers, names and units start with their type's mark.

    A name is a capitalised word inside a sentence.  Null and empty texts have no words.
    """
    out = F.regexp_replace(text, "[\u0001-\u0003]", " ")
    out = F.regexp_replace(out, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)", f"{NAME}$1")
    out = F.regexp_replace(out, "[0-9]+", f" {NUMBER}$0 ")
    out = F.regexp_replace(out, f"({NUMBER}[0-9]+)[ -]+({'|'.join(UNITS)})\\b", f"$1 {UNIT}$2")
    out = F.regexp_replace(out, "[^\\p{L}\\p{N}\u0001-\u0003]+", " ")
    return F.array_remove(F.split(F.lower(out), " "), "")


def _template(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w < "\u0004", F.substring(w, 1, 1)).otherwise(w))


def _windows(template: Column) -> Column:
    """A hash for every run of ``WINDOW_WORDS`` template words, in order."""

    def hashes(words: Column) -> Column:
        last = F.size(words) - WINDOW_WORDS + 1
        return F.when(last > 0, F.transform(
            F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))))

    # As the element of an array the template is worked out once, not once for each window.
    return F.transform(F.array(template), hashes)[0]


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(hash, item_id, item_words, at, usable) of every window with enough real words."""
    words = benchmark.where("item_id is not null").select("item_id", marked_words(F.col("text")).alias("item_words"))
    rows = words.withColumn("template", _template(F.col("item_words"))).select(
        "item_id", "item_words", "template", F.posexplode(_windows(F.col("template"))).alias("at", "hash"))
    literal = F.size(F.filter(F.slice("template", F.col("at") + 1, WINDOW_WORDS), lambda w: w >= "\u0004"))
    return rows.where(literal >= LEAST_LITERAL).drop("template")


def _slots(places: Column, shift: Column) -> Column:
    """(at, asked, given) of the question's placeholders inside the windows at ``places``."""
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + WINDOW_WORDS - 1))))
    pairs = F.transform(covered, lambda i: F.struct(
        i.alias("at"), F.get("item_words", i).alias("asked"), F.get("words", i + shift).alias("given")))
    return F.filter(pairs, lambda s: s.asked < "\u0004")


def _odd_slots(slots: Column) -> Column:
    """Where a value stands against another one than most of its repeats do; of equally many the own value counts."""
    weighed = F.transform(slots, lambda s: F.struct(
        s.at.alias("at"), s.asked.alias("asked"),
        F.struct(F.size(F.filter(slots, lambda t: (t.asked == s.asked) & (t.given == s.given))).alias("times"),
                 (s.asked == s.given).alias("same"), s.given.alias("given")).alias("weight")))
    odd = F.filter(weighed, lambda s: F.exists(weighed, lambda t: (t.asked == s.asked) & (t.weight > s.weight)))
    return F.transform(odd, lambda s: s.at)


def _plain_words(text: Column) -> Column:
    """Words, numbers and operators in lower case, without other punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(_PLAIN_WORD), F.lit(0))


def _word_for_word(docs: DataFrame, benchmark: DataFrame, questions: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of the items without windows in ``questions``, where a document holds all their words in a row.

    A single word is no question.  None if every item has windows.
    """
    size = F.size("asked")
    start = F.when(size <= WHOLE_WORDS, size).otherwise(F.pow(F.lit(2), F.floor(F.log2(size)))).cast("int")
    items = checkpointed(
        benchmark.where("item_id is not null").join(questions.select("item_id").distinct(), "item_id", "left_anti")
        .select("item_id", _plain_words(F.col("text")).alias("asked")).where(size >= 2).distinct()
        .select("item_id", start.alias("start"), F.xxhash64(F.slice("asked", 1, start)).alias("hash"),
                F.array_join("asked", " ").alias("asked"))
    )
    starts = [r.start for r in items.select("start").distinct().collect()]  # one for each length or power of two
    if not starts:
        return None

    def runs(words: Column, n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
        return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, n)))

    def hashes(words: Column) -> Column:
        return F.array_distinct(F.flatten(F.array(*(runs(words, n) for n in starts))))

    texts = docs.where("doc_id is not null and text is not null")
    found = texts.select("doc_id", F.explode(F.transform(F.array(_plain_words(F.col("text"))), hashes)[0]).alias("hash"))
    likely = checkpointed(found.join(items, "hash").select("doc_id", "item_id", "asked").distinct())
    words = (
        texts.join(likely.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.array_join(_plain_words(F.col("text")), " ").alias("words"))
    )
    held = F.concat(F.lit(" "), "words", F.lit(" ")).contains(F.concat(F.lit(" "), "asked", F.lit(" ")))
    return likely.join(words, "doc_id").where(held).select("doc_id", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, reparameterised): benchmark questions found in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    ``coverage`` is the share of the question's windows found in consistent alignments, at
    least ``LEAST_COVERAGE``; ``reparameterised`` tells that some value in them differs.  Rows
    without id and null or empty texts match nothing.  Questions without a window of enough
    real words are found word for word only.  Rows that repeat an id count as one.
    """
    questions = checkpointed(_benchmark_windows(benchmark))
    # A benchmark of bounded size goes to every executor whole; a larger one is shuffled.
    side = F.broadcast if questions.count() <= BROADCAST_WINDOWS else (lambda df: df)
    windows = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(_windows(_template(marked_words(F.col("text"))))).alias("doc_at", "hash"))
    found = windows.join(side(questions.select("hash").distinct()), "hash", "left_semi").distinct()

    sizes = questions.groupBy("item_id").agg(
        F.count_distinct("at").alias("item_windows"), F.first("item_words").alias("item_words"))
    in_line = checkpointed(
        found.join(side(questions.select("hash", "item_id", "at").distinct()), "hash")
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("places"))  # at most the question's own windows
    )
    likely = (
        in_line.groupBy("doc_id", "item_id").agg(F.sum(F.size("places")).alias("places"))
        .join(side(sizes.select("item_id", "item_windows")), "item_id")
        .where(F.col("places") >= LEAST_COVERAGE * F.col("item_windows")).select("doc_id", "item_id")
    )
    likely = checkpointed(likely)
    words = (
        docs.select("doc_id", "text").join(likely.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", marked_words(F.col("text")).alias("words"))
    )
    lines = (
        in_line.join(likely, ["doc_id", "item_id"]).join(side(sizes), "item_id").join(words, "doc_id")
        .withColumn("slots", _slots(F.col("places"), F.col("shift")))
        .withColumn("odd", _odd_slots(F.col("slots")))
        .withColumn("changed", F.exists("slots", lambda s: (s.asked != s.given) & ~F.array_contains("odd", s.at)))
        .select("doc_id", "item_id", "item_windows", "changed", "odd", F.explode("places").alias("place"))
        .where(~F.exists("odd", lambda at: at.between(F.col("place"), F.col("place") + WINDOW_WORDS - 1)))
    )
    copies = (
        lines.groupBy("doc_id", "item_id").agg(
            (F.count_distinct("place") / F.first("item_windows")).alias("coverage"),
            F.max("changed").alias("reparameterised"))
        .where(F.col("coverage") >= LEAST_COVERAGE)
    )
    whole = _word_for_word(docs, benchmark, questions)
    if whole is None:
        return copies
    return copies.unionByName(whole.select("*", F.lit(1.0).alias("coverage"), F.lit(False).alias("reparameterised")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no question, columns unchanged."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
