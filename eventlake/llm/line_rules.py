"""Clean texts line by line, then reject documents that lose too much.

A line is removed if it is navigation (many separators for its words), is
boilerplate (``PHRASES`` make up a third of it or more), or ends without punctuation though it is long
enough to be a sentence.  In a paragraph wrapped at a fixed width only the last line
needs punctuation.  A document is kept if most of its words remain.

Before that, documents that are very short or repeat themselves are rejected
by their counts.  A null text has no words and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import WORD

# Phrases of notices and controls rather than of the text itself, in lower case.
PHRASES = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript", "lorem ipsum",
           "privacy policy", "sign up for our newsletter", "terms of service", "terms of use")
# Separators between the entries of a menu.
SEPARATORS = r"(^|[\x20\t])[|»›•>·]($|[\x20\t])"
# What may end a sentence.  After Latin and East Asian marks come those of Indic,
# Arabic, Syriac, Armenian, Ethiopic, Burmese, Khmer, Tibetan and Mongolian.  Thai and Lao mark no ends, so any letter may be one.
SENTENCE_END = r"""[.!?:;…‽。！？：；｡．।॥۔؟؛܀܁܂։՜՞።፧፨၊။។៕།༎᠃᠉\p{IsThai}\p{IsLao}]"""
# What may follow the end: quotes, brackets and white space.
CLOSING = "\"'”’»“‘«›‹)]）」』】》〉 \t\r\n"
# Paragraphs end before a blank line.
PARAGRAPH = r"\n(?=[\x20\t\r]*(?:\n|\z))"
SENTENCE_WORDS = 4
LEAST_LEFT = 0.5
LEAST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED = 0.2


def ends_sentence(text: Column) -> Column:
    """Whether the text ends with punctuation, but for quotes, brackets and white space."""
    return F.right(F.rtrim(text, F.lit(CLOSING)), F.lit(1)).rlike(SENTENCE_END)


def is_wrapped(lines: Column) -> Column:
    """Whether the lines of a paragraph are as full as its width allows: the next line's first word never fits."""
    width = F.array_max(F.transform(lines, lambda s: F.length(F.rtrim(s))))
    facts = F.transform(lines, lambda s: F.struct(F.length(F.rtrim(s)).alias("n"), F.length(
        F.substring_index(F.trim(s), " ", 1)).alias("first")))
    # The paragraph's facts are values of one row each, so that they are computed once and not for every line.
    return F.transform(F.array(F.struct(width.alias("width"), facts.alias("facts"))), lambda p: F.forall(
        F.zip_with(F.slice(p["facts"], 1, F.size(p["facts"]) - 1), F.slice(p["facts"], 2, F.size(p["facts"])),
                   lambda a, b: (a["n"] == 0) | (a["n"] + 1 + b["first"] > p["width"])), lambda full: full))[0]


def clean_lines(text: Column) -> Column:
    """The lines of a text that pass the line rules."""
    paragraphs = F.transform(F.split(text, PARAGRAPH), lambda p: F.struct(F.split(p, "\n").alias("lines"), ends_sentence(
        p).alias("ended")))
    judged = F.transform(paragraphs, lambda p: F.struct(p["lines"].alias("lines"), (
        p["ended"] & (F.size(p["lines"]) > 1) & is_wrapped(p["lines"])).alias("wrapped")))
    return F.flatten(F.transform(judged, lambda p: F.filter(p["lines"], lambda s: keeps_line(s, p["wrapped"]))))


def is_boilerplate(line: Column, words: Column) -> Column:
    """Whether the phrases of notices are a third of the line's words or more; prose may mention them."""
    phrases = f"({'|'.join(PHRASES)})" + r"[^\x20\x09-\x0D]*"
    rest = F.regexp_count(F.regexp_replace(F.lower(line), phrases, " "), F.lit(WORD))
    return F.when(F.lower(line).rlike(phrases), rest * 3 <= words * 2).otherwise(False)


def keeps_line(line: Column, wrapped: Column) -> Column:
    """Whether a line passes the line rules; blank lines do.  ``wrapped``: it needs no punctuation."""
    words = F.regexp_count(line, F.lit(WORD))
    return ~((F.regexp_count(line, F.lit(SEPARATORS)) * 3 >= words) & (words > 0)
             | is_boilerplate(line, words)
             | (words >= SENTENCE_WORDS) & ~wrapped & ~ends_sentence(line))


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Add the counts behind the rules, ``clean_text`` (the lines that pass), ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``.  Repeated words are those within a
    window of five words that occurs twice or more in the document, the first
    occurrence included.  Everything is computed within the row: windows are
    compared as 64-bit hashes, sorted only for documents that have equal ones.
    """
    text, span = F.coalesce("text", F.lit("")), REPEAT_WINDOW
    df = docs.select("doc_id", text.alias("text"),
                     F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), F.split(text, "\n").alias("lines"))
    df = df.select("doc_id", "text", "lines", F.size("words").cast("long").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    window = F.transform(F.sequence(F.lit(0), F.size("codes") - span),
                         lambda i: F.xxhash64(*(F.get(F.col("codes"), i + j) for j in range(span))))
    worded = F.filter("lines", lambda s: s.rlike(WORD))
    df = df.select("doc_id", "text", "n_words", "word_chars", "lines", worded.alias("worded"),
                   F.when(F.size("codes") >= span, window).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # The starts of windows that have an equal, from windows sorted with their positions.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    equal = lambda x, j: F.get(F.col("sorted"), j)["w"].eqNullSafe(x["w"])
    df = df.withColumn("starts", F.array_sort(F.transform(
        F.filter("sorted", lambda x, j: equal(x, j - 1) | equal(x, j + 1)), lambda x: x["i"])))
    # Each window covers its words up to the next such window.
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + span - F.greatest(s["end"], i)).alias("n"), (i + span).alias("end")),
        lambda s: s["n"].cast("long"))
    df = df.select(
        "doc_id", "text", "n_words", "word_chars",
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        F.array_join(clean_lines(F.col("text")), "\n").alias("clean_text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(MOST_REPEATED * 100))
    left = F.regexp_count("clean_text", F.lit(WORD))
    df = df.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= F.col("n_words") * LEAST_LEFT)).drop("text")
    # A generator of one row keeps later filters on these columns from being moved below the steps above, where
    # every use of a column would compute it anew.
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def line_rules_report(docs: DataFrame) -> DataFrame:
    """Per document the counts, and whether it is kept."""
    return apply_line_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept")
