"""Group the spelling variants of a corpus under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found with rotations: a word is closed by a terminator
and turned round at every place, which puts each of its characters last once.
Without that last character, the rotations of two words that differ there are
equal, and so is a whole rotation of the word that lacks the character. Sorting
the rotations therefore brings near words together whatever place they differ in,
and a group has at most one word for each letter of the alphabet and one without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored

WORD = re.compile("[a-zÀ-ÿ]+")
TERMINATOR = "$"  # no word holds it
MIN_LENGTH, MIN_COUNT, RATIO = 7, 2, 10

# A task hands on its counts when it holds so many words, which bounds its memory.
WORDS_IN_MEMORY = 500_000
TEXTS_AT_ONCE = 256


def lower_ascii(text: str) -> str:
    """The text with A-Z, and nothing else, in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the letter runs of all texts, lower-cased in A-Z, and how often they occur.

    Only words of at least ``min_length`` characters and ``min_count`` occurrences are
    returned. Null and empty texts have none, repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            long = [(word, n) for word, n in counts.items() if len(word) >= min_length]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"]
            )

        for texts in batches:
            for start in range(0, texts.num_rows, TEXTS_AT_ONCE):
                for text in texts.column(0).slice(start, TEXTS_AT_ONCE).to_pylist():
                    counts.update(WORD.findall(lower_ascii(text)))
                if len(counts) > WORDS_IN_MEMORY:
                    yield batch()
                    counts.clear()
        yield batch()

    counted = docs.select("text").filter("text is not null").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Each rotation whole, as the ``stem`` of longer ones, and without its last letter, if that is not the terminator."""

    def turned(k: Column) -> Column:
        rest = F.concat(F.substring(word, k + 1, F.length(word)), F.lit(TERMINATOR))
        whole = F.struct(F.concat(rest, F.substring(word, F.lit(1), k)).alias("stem"), F.lit("").alias("last"))
        cut = F.struct(
            F.concat(rest, F.substring(word, F.lit(1), k - 1)).alias("stem"), F.substring(word, k, F.lit(1)).alias("last")
        )
        return F.when(k == 0, F.array(whole)).otherwise(F.array(whole, cut))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), turned))


def _near(a: Column, b: Column, stem: Column) -> Column:
    """Whether two members of a group count as near here.

    Where a letter stands beside an equal one, leaving out either gives the same
    word; only the one that another letter or the end follows counts.
    """
    replaced = (a["last"] != "") & (b["last"] != "") & (a["last"] != b["last"])
    first = F.substring(stem, 1, 1)
    return replaced | ((a["last"] == "") != (b["last"] == "")) & (F.concat(a["last"], b["last"]) != first)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many near words each word has, and the most frequent of them.

    ``best`` has the near word as ``word`` and its count negated as ``rank``; of equal counts
    the word that comes first in code-point order wins. Words without near ones are left out.
    """
    turned = counts.select(F.inline(_rotations(F.col("word"))), "n")
    groups = turned.groupBy("stem").agg(F.collect_list(F.struct("last", "n")).alias("members")).filter(F.size("members") > 1)
    stem = F.col("stem")
    before, after = (F.substring_index(stem, TERMINATOR, side) for side in (-1, 1))
    members = F.array_sort(
        F.transform(
            "members", lambda m: F.struct((-m["n"]).alias("rank"), F.concat(before, m["last"], after).alias("word"), m["last"].alias("last"))
        )
    )
    scanned = groups.select("stem", members.alias("members")).select("stem", "members", F.explode("members").alias("own"))
    others = F.filter("members", lambda m: _near(m, F.col("own"), stem))
    found = scanned.select(F.col("own.word").alias("word"), others.alias("others")).filter(F.size("others") > 0)
    best = F.struct(F.col("others")[0]["rank"].alias("rank"), F.col("others")[0]["word"].alias("word"))
    per_group = found.select("word", F.size("others").cast("long").alias("n_near"), best.alias("best"))
    return per_group.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: the end of its chain of forms.

    Each step leads to a more frequent word, so chains end. A round doubles the
    steps that are behind a word.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling_roots")
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The form of every word of ``counts`` (``word, n``, one row per word).

    ``word, form, root, n, n_near, form_n``. ``form`` is the most frequent near word, if it
    occurs at least ``ratio`` times as often as the word; ``root`` is where following
    the forms ends, the word itself if it has none. An empty table gives no rows.
    """
    counts = stored(counts.select("word", "n"), "word_counts")
    found = counts.join(near_words(counts), "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = _roots(judged.filter("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
