"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs of the training texts. The counts are stored as
sorted arrays in the shared folder, cut into shards, and workers map them into
memory to look up whole batches of texts by binary search. Every pair is stored,
also those seen once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import shared_arrays
from marketlake.llm.common import documents, fold, stored
from marketlake.llm.hashing import byte_array, word_hashes
from marketlake.session import new_run_folder

FOLDS, HELD_OUT_FOLD = 7, 2

# Closes every text; word hashes are 64-bit, so no word is expected to share it.
END = np.int64(-0x5E3779B97F4A7C15)

SHARD_ROWS = 4_000_000
SENT_ROWS = 250_000
CHUNK_TEXTS = 512

# A pair of word numbers is one key: the first in the upper half, the second in the lower one.
LOW_HALF = 0xFFFFFFFF
SPREAD = 1_000_003
SUMS = ["after", "once", "twice", "more", "total"]


def text_tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text in lower case (A-Z only), and its end."""
    return np.append(word_hashes(byte_array(text, lower=True)).view(np.int64), END)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """A few texts at a time with their joined tokens and the number of tokens of each."""
    for batch in batches:
        for i in range(0, len(batch), CHUNK_TEXTS):
            rows = batch.iloc[i : i + CHUNK_TEXTS]
            tokens = [text_tokens(text) for text in rows.text]
            yield rows, np.concatenate(tokens), np.array([len(t) for t in tokens])


def _counted(name: str, values: list[np.ndarray]) -> pd.DataFrame:
    found, counts = np.unique(np.concatenate(values), return_counts=True)
    return pd.DataFrame({name: found, "n": counts})


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: list[np.ndarray] = []
    for _, tokens, _ in _chunks(batches):
        waiting.append(tokens)
        if sum(map(len, waiting)) > SHARD_ROWS:
            yield _counted("word", waiting)
            waiting = []
    if waiting:
        yield _counted("word", waiting)


@dataclass(frozen=True)
class Vocabulary:
    """Words sorted by hash over several files; the place of a word is its number."""

    folder: str
    names: tuple[str, ...]
    lowest: tuple[int, ...]
    before: tuple[int, ...]
    size: int
    tokens: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; -1 and 0 if it is unknown."""
        asked, back = np.unique(words, return_inverse=True)
        numbers, counts = np.full(len(asked), -1, dtype=np.int64), np.zeros(len(asked), dtype=np.int64)
        cuts = [0, *np.searchsorted(asked, self.lowest[1:]), len(asked)] if self.names else []
        for name, before, a, b in zip(self.names, self.before, cuts[:-1], cuts[1:], strict=True):
            if a < b:
                own = shared_arrays.mapped(self.folder, f"{name}-words", "i8")
                at = np.minimum(np.searchsorted(own, asked[a:b]), len(own) - 1)
                known = np.flatnonzero(own[at] == asked[a:b])
                numbers[a + known] = before + at[known]
                counts[a + known] = shared_arrays.mapped(self.folder, f"{name}-counts", "i8")[at[known]]
        return numbers[back], counts[back]


def build_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    words = stored(texts.mapInPandas(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"word": [], "n": []}, dtype="int64"), *batches])
        if len(rows):
            name = uuid.uuid4().hex
            shared_arrays.save(folder, f"{name}-words", rows.word.to_numpy("int64"))
            shared_arrays.save(folder, f"{name}-counts", rows.n.to_numpy("int64"))
            yield pd.DataFrame({"name": [name], "lowest": [rows.word.iloc[0]], "size": [len(rows)], "tokens": [rows.n.sum()]})

    shards = max(1, words.count() // SHARD_ROWS)
    dealt = words.repartitionByRange(shards, "word").sortWithinPartitions("word")
    files = dealt.mapInPandas(save, "name string, lowest long, size long, tokens long").toPandas().sort_values("lowest")
    ends = np.cumsum([0, *files["size"]]).tolist()
    return Vocabulary(folder, tuple(files.name), tuple(files.lowest.tolist()), tuple(ends[:-1]), ends[-1], int(files.tokens.sum()))


def _pairs(numbers: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """Each token with the one before it, as one key; ``start`` stands before a text, -1 makes a key below zero."""
    previous = np.concatenate([[start], numbers[:-1]])
    previous[np.cumsum(lengths)[:-1]] = start
    return np.where((previous < 0) | (numbers < 0), -1, (previous << 32) | np.maximum(numbers, 0))


def count_pairs(batches: Iterator[pd.DataFrame], vocabulary: Vocabulary) -> Iterator[pd.DataFrame]:
    waiting: list[np.ndarray] = []
    for _, tokens, lengths in _chunks(batches):
        waiting.append(_pairs(vocabulary.look_up(tokens)[0], lengths, vocabulary.size))
        if sum(map(len, waiting)) > SHARD_ROWS:
            yield _counted("pair", waiting)
            waiting = []
    if waiting:
        yield _counted("pair", waiting)


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from how many entries have counts 1 to 4."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in kinds)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])])


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    width: int
    shares: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pair_kinds: int
    word_kinds: np.ndarray

    def _part(self, numbers: np.ndarray, kind: str, dtype: str, columns: int = 1) -> np.ndarray:
        """Entries of an array that holds one row for every word number, cut into files of equal width."""
        found = np.zeros((len(numbers), columns))
        for part in np.unique(numbers[numbers >= 0] // self.width):
            own = np.flatnonzero((numbers >= 0) & (numbers // self.width == part))
            rows = shared_arrays.mapped(self.vocabulary.folder, f"{part}-{kind}", dtype).reshape(-1, columns)
            if len(rows):
                found[own] = rows[numbers[own] % self.width]
        return found

    def probabilities(self, numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of every token after the one before it."""
        followers = self._part(numbers, "after", "i8")[:, 0]
        total = max(self.pair_kinds, 1)
        spare = float(self.word_discounts[1:] @ self.word_kinds) / total if self.pair_kinds else 1.0
        held_back = self.word_discounts[np.minimum(followers, 3).astype(int)]
        lower = (followers - held_back) / total + spare / (self.vocabulary.size + 1)

        previous = np.concatenate([[self.vocabulary.size], numbers[:-1]])
        previous[np.cumsum(lengths)[:-1]] = self.vocabulary.size
        contexts = self._part(previous, "contexts", "i8", 4)
        count = self._pair_counts(_pairs(numbers, lengths, self.vocabulary.size))
        seen = np.maximum(contexts[:, 3], 1)
        backed_off = contexts[:, :3] @ self.pair_discounts[1:]
        own = (count - self.pair_discounts[np.minimum(count, 3).astype(int)]) / seen
        return np.where(contexts[:, 3] > 0, own + backed_off / seen * lower, lower)

    def _pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        asked, back = np.unique(pairs, return_inverse=True)
        counts, shares = np.zeros(len(asked), dtype=np.int64), _share(asked >> 32, asked & LOW_HALF, self.shares)
        for part in np.unique(shares[asked >= 0]):
            keys = shared_arrays.mapped(self.vocabulary.folder, f"{part}-pairs", "i8")
            own = np.flatnonzero((shares == part) & (asked >= 0))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, asked[own]), len(keys) - 1)
                known = keys[at] == asked[own]
                counts[own[known]] = shared_arrays.mapped(self.vocabulary.folder, f"{part}-counts", "u4")[at[known]]
        return counts[back]


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up the counts of equal pairs in sorted batches; a pair may go on in the next batch."""
    pairs, n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        pairs, n = np.append(pairs, batch.pair.to_numpy()), np.append(n, batch.n.to_numpy())
        first = np.append(0, np.flatnonzero(np.diff(pairs)) + 1)
        pairs, n = pairs[first], np.add.reduceat(n, first)
        yield pairs[:-1], n[:-1]
        pairs, n = pairs[-1:], n[-1:]
    yield pairs, n


def _share(first, second, shares: int):
    """Which of the evenly filled files holds a pair, for numbers, arrays and columns: the pairs of one frequent word go to all of them."""
    return (first * SPREAD + second) % shares


def _runs(first: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Per first word of sorted pairs: how many second words it has once, twice and more often, and how often it occurs."""
    starts = np.append(0, np.flatnonzero(np.diff(first)) + 1)
    columns = {"once": n == 1, "twice": n == 2, "more": n > 2, "total": n}
    return pd.DataFrame({"word": first[starts], **{name: np.add.reduceat(v.astype("int64"), starts) for name, v in columns.items()}})


def save_pairs(batches: Iterator[pd.DataFrame], folder: str, shares: int) -> Iterator[pd.DataFrame]:
    """Store the pairs of one share and sum up all of them.

    Returns per word what ``_runs`` counts and, as ``after``, how many words it follows
    here. Under the number -k stands how many pairs occur k times.
    """
    merged = [(pairs, n) for pairs, n in _merged(batches) if len(pairs)]
    if not merged:
        return
    pairs, n = (np.concatenate(values) for values in zip(*merged))
    first, second = pairs >> 32, pairs & LOW_HALF
    share = _share(int(first[0]), int(second[0]), shares)
    shared_arrays.save(folder, f"{share}-pairs", pairs)
    shared_arrays.save(folder, f"{share}-counts", n.astype(np.uint32))
    words, after = np.unique(second, return_counts=True)
    kinds = pd.DataFrame({"word": [-1, -2, -3, -4], "after": np.bincount(np.minimum(n, 5), minlength=6)[1:5]})
    for sums in (kinds, pd.DataFrame({"word": words, "after": after}), _runs(first, n)):
        for i in range(0, len(sums), SENT_ROWS):
            yield sums.iloc[i : i + SENT_ROWS].reindex(columns=["word", *SUMS], fill_value=0)


def save_words(batches: Iterator[pd.DataFrame], folder: str, width: int) -> Iterator[pd.DataFrame]:
    """Store the sums of every word of one range; returns how many words follow 1, 2, … different ones."""
    after, contexts, part = np.zeros(width, dtype=np.int64), np.zeros((width, 4), dtype=np.int64), None
    for batch in batches:
        if len(batch):
            part, own = int(batch.word.iloc[0]) // width, batch.word.to_numpy() % width
            after[own], contexts[own] = batch.after, batch[SUMS[1:]]
    if part is not None:
        shared_arrays.save(folder, f"{part}-after", after)
        shared_arrays.save(folder, f"{part}-contexts", contexts)
        kinds = np.bincount(np.minimum(after, 5), minlength=6)
        yield pd.DataFrame({"kind": np.arange(1, 6), "n": kinds[1:]})


def train(texts: DataFrame) -> Model:
    """Count all texts and store the model; the driver sees names, sizes and a few sums."""
    folder = new_run_folder(texts.sparkSession, "language_model")
    vocabulary = build_vocabulary(texts, folder)
    if vocabulary.size >= 1 << 31:
        raise ValueError("pairs hold word numbers of 31 bits; score such a corpus by language or source")
    parts = vocabulary.tokens // SHARD_ROWS + 1
    width = vocabulary.size // parts + 1
    pairs = texts.mapInPandas(partial(count_pairs, vocabulary=vocabulary), "pair long, n long")
    share = _share(F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit(LOW_HALF)), parts)
    dealt = pairs.repartitionById(parts, share.cast("int")).sortWithinPartitions("pair")
    schema = ", ".join(f"{name} long" for name in ("word", *SUMS))
    sums = stored(dealt.mapInPandas(partial(save_pairs, folder=folder, shares=parts), schema), "pair_sums")
    kinds = dict(sums.filter("word < 0").groupBy("word").agg(F.sum("after")).collect())

    words = sums.filter("word >= 0").groupBy("word").agg(*[F.sum(name).alias(name) for name in SUMS])
    words = words.repartitionById(parts, F.floor(F.col("word") / width).cast("int"))
    rows = words.mapInPandas(partial(save_words, folder=folder, width=width), "kind long, n long").collect()
    word_kinds = np.zeros(5)
    for kind, n in rows:
        word_kinds[kind - 1] += n
    total = sums.filter("word >= 0").agg(F.sum("after")).first()[0] or 0
    return Model(
        vocabulary,
        width,
        parts,
        discounts(np.array([kinds.get(-k, 0) for k in range(1, 5)])),
        discounts(word_kinds[:4]),
        total,
        np.array([word_kinds[0], word_kinds[1], word_kinds[2:].sum()]),
    )


RESULT = "n_tokens long, n_known long, base_score double, score double"


def score_texts(model: Model, texts: pd.Series) -> pd.DataFrame:
    """Log10 probability of each text, by single words and by the model."""
    found, size, total = [], model.vocabulary.size, model.vocabulary.tokens
    for _, tokens, lengths in _chunks(iter([pd.DataFrame({"text": texts})])):
        numbers, counts = model.vocabulary.look_up(tokens)
        columns = [
            counts > 0,
            np.log10((counts + 1) / (total + size + 1)),
            np.log10(model.probabilities(numbers, lengths)),
        ]
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(values.astype(float), starts) for values in columns]
        found.append(np.stack([lengths, *sums], axis=1))
    rows = np.concatenate(found) if found else np.zeros((0, 4))
    out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])
    return out.astype({"n_tokens": "int64", "n_known": "int64"})


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row.

    A null or empty text is its end alone. Words that the training texts lack get
    the probability kept for unknown ones, and repeated rows score alike. With no
    training text all words are equally unlikely.
    """

    def judge(texts: pd.Series) -> pd.DataFrame:
        return score_texts(model, texts)

    judged = F.pandas_udf(judge, RESULT)
    return docs.select("doc_id", judged("text").alias("s")).select("doc_id", "s.*")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder under a model of those that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = train(docs.filter(fold(FOLDS) != HELD_OUT_FOLD).select("text"))
    scored = score(docs, model).withColumn("held_out", fold(FOLDS) == HELD_OUT_FOLD)
    return scored.withColumn("train_tokens", F.lit(model.vocabulary.tokens).cast("long"))
