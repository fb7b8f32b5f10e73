"""Heuristic quality rules: a threshold table compiled into one projection.

Counts are taken from the whole text with built-in functions only. Every rule
is a row of ``RULES``: a ratio of two counts and the range that it may lie in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, let, whole_text, words_of

WINDOW = 5
LONG_WORD = 40

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are or at from "
    "der die und das ist nicht ein eine den mit von zu im für auf dem des sich "
    "le la les des et un une du est que qui dans pour pas sur avec en au "
    "el los las de y una por con no se del su para es lo como"
).split()


class Rule(NamedTuple):
    """Reject a text whose ``part / whole`` lies outside ``least`` .. ``most``."""

    name: str
    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    from_words: int = 0


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", most=0.3),
    Rule("exclamations", "n_exclamations", "n_words", most=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("long_words", "n_long_words", "n_words", most=0.2),
    Rule("stop_words", "n_stop_words", "n_words", least=0.005, from_words=100),
)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word runs that occur at least twice.

    Windows are compared by 64-bit hash. Sorting (hash, start) puts equal
    windows side by side; overlapping ones count their shared words once.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda s, i: F.when(i == F.size(starts) - 1, F.lit(window)).otherwise(
                F.least(F.lit(window), F.get(starts, i + 1) - s)
            ),
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def starts_of_repeated(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])

        return F.array_sort(F.transform(F.filter(ordered, twin), lambda x: x["i"]))

    def count(grams: Column) -> Column:
        placed = F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), lambda ordered: let(starts_of_repeated(ordered), covered))
        )

    def grams(hashes: Column) -> Column:
        last = F.size(hashes) - window
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])
        )

    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(grams(hashes), count))
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of the counts that the rules divide by each other."""

    def only(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            only("#*$%&|<>").alias("n_symbols"),
            only("!").alias("n_exclamations"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.length(w) > LONG_WORD)).cast("long").alias("n_long_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))).cast("long").alias("n_stop_words"),
        )

    lines_with_a_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: let(lines_with_a_word, lambda lines: counts(words, lines)))


def base_failed(counts: Column) -> Column:
    """Too short, or over a fifth of the words stand in repeated five-word runs."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def verdict(counts: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True if the text passes the base checks and every rule of the table."""

    def broken(rule: Rule) -> Column:
        part, whole = counts[rule.part], counts[rule.whole]
        outside = (part < rule.least * whole) | (part > rule.most * whole)
        return outside & (counts["n_words"] >= rule.from_words)

    return ~reduce(lambda a, b: a | b, map(broken, rules), base_failed(counts))


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the counts and the verdict of every row.

    One projection without shuffle or user function. Null and empty texts have
    no words and fail; repeated rows are judged alike, each in its own row.
    Other columns of the input play no part.
    """
    counted = docs.select("doc_id", text_counts(whole_text()).alias("counts"))
    c = F.col("counts")
    return counted.select(
        "doc_id",
        *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(c).alias("base_failed"),
        verdict(c, rules).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes, with all their columns."""
    return docs.filter(let(text_counts(whole_text()), lambda counts: verdict(counts, rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    return judge(documents(spark, folder))
