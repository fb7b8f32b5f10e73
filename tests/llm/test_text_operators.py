"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import (
    common,
    exact_dedup,
    language_model,
    license_scan,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts() -> list[str | None]:
    """Random words, with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[:8], texts[8:16], strict=True)]
    for text in texts[16:26]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [text, text.replace(" ", "\t \n", 3), " ".join(words)]
    return [*texts, None, "", " \n ", "one", "one two", "ab " * 300, "x" * 1000, "A\x00b <|endoftext|> 漢字 🙂"]


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b", "B"][i % 4], 0, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def awkward(spark):
    """Repeated rows, and rows without an id."""
    rows = [(1, "same text here"), (1, "same text here"), (None, "same text here"), (None, None), (2, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_dedup_finds_equal_texts_even_if_digests_collide(docs):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for digest in (exact_dedup.sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))):
        found = by_id(exact_dedup.deduplicate(docs, digest))
        for i, text in enumerate(plain):
            assert (found[i].keep_id, found[i].group_size) == (plain.index(text), plain.count(text))
            assert found[i].kept == (plain.index(text) == i)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_near_dedup_links_all_similar_texts(docs):
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    found = by_id(near_dedup.near_duplicates(docs))
    assert [found[i].component_id for i in range(len(sets))] == component
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_pipeline_drops_copies_that_share_four_fifths_of_their_five_word_runs(spark):
    text = [f"word{i}" for i in range(1000)]
    longer = text + [f"more{i}" for i in range(200)]
    scattered = [f"new{i}" if i % 40 == 20 else word for i, word in enumerate(text)]
    rows = [(i, " ".join(words)) for i, words in enumerate([text, longer, scattered])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_map_of_ids_lets_partners_through_and_few_others(spark):
    rows = spark.range(-3000, 3000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    wanted = rows.filter("doc_id % 7 = 0").select("doc_id")
    with_null = wanted.union(spark.createDataFrame([(None,)], "doc_id long"))
    passed = {row.doc_id for row in common.maybe_among(rows, with_null).collect()}
    expected = {row.doc_id for row in wanted.collect()}
    assert expected <= passed and len(passed) <= len(expected) + 5
    assert common.maybe_among(rows, wanted.limit(0)).count() == 0


def brute_repeats(texts):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        results.append(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return results


def test_suffix_dedup_removes_what_occurs_earlier(docs):
    found = by_id(suffix_dedup.remove_repeats(docs))
    assert [bytes(found[i].kept) for i in range(len(TEXTS))] == brute_repeats(TEXTS)


def test_suffixes_are_sorted_by_content():
    data = np.frombuffer(b"".join(t.encode() for t in TEXTS if t)[:4000], dtype=np.uint8)
    starts = np.random.default_rng(1).permutation(len(data) - 100)[:500]
    order = suffix_dedup.Suffixes(data).sort(starts)
    strings = [data[s : s + 100].tobytes() for s in starts[order]]
    assert strings == sorted(strings)


def test_anchor_with_too_many_blocks_is_settled_in_parts():
    blocks = pd.DataFrame({"anchor": 1, "doc_id": [1, 2, 3], "start": 0, "data": [b"a" * 100, b"a" * 100, b"b" * 100]})
    parts = suffix_dedup.repeated_ranges(blocks, complete=False)
    assert parts.string.tolist() == [None, b"a" * 100, b"b" * 100] and parts.doc_id.tolist() == [2, 1, 3]
    whole = suffix_dedup.repeated_ranges(blocks, complete=True)
    assert whole[["doc_id", "start", "end"]].to_numpy().tolist() == [[2, 0, 1]]


@pytest.mark.parametrize("most", [4096, 2])
def test_suffix_dedup_survives_hash_collisions(docs, monkeypatch, most):
    """With one hash for all anchors and few blocks sorted together, only equal bytes are removed."""
    real = suffix_dedup.blocks_of
    alike = lambda data: real(data)._replace(anchor=np.zeros(len(real(data).first), dtype=np.int64))
    monkeypatch.setattr(suffix_dedup, "SORTED_BLOCKS", most)
    texts = [t for t in TEXTS if t and len(t) < 2000][:60]
    rows = []
    for doc_id, text in enumerate(texts):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        own = alike(data)
        rows += [(int(a), doc_id, int(f), data[f : e + 99].tobytes()) for f, e, a in zip(own.first, own.end, own.anchor)]
    blocks = pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "data"])
    found = pd.concat(suffix_dedup.settle(iter([blocks])))
    gone = {(r.doc_id, s) for r in found[found.string.isna()].itertuples() for s in range(r.start, r.end)}
    single = found[found.string.notna()].sort_values(["doc_id", "start"])
    gone |= {(r.doc_id, r.start) for r in single[single.duplicated("string")].itertuples()}
    seen, want = set(), set()
    for doc_id, text in enumerate(texts):
        data = text.encode()
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            want |= {(doc_id, start)} if string in seen else set()
            seen.add(string)
    assert gone == want


def test_packing_loses_no_token(docs):
    pieces = packing.pack(docs, packing.vocabulary_path(), window=64).collect()
    vocabulary = packing.encoding(packing.vocabulary_path())
    whole, windows = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(whole.setdefault(p.doc_id, b"")) == 4 * p.start and len(p.ids) == 4 * p.length
        whole[p.doc_id] += bytes(p.ids)
        windows[p.sequence_id] += p.length
    assert {i: ids for i, ids in whole.items()} == {
        i: (packing.token_ids(vocabulary, t)).tobytes() + b"\0" * 4 for i, t in enumerate(TEXTS)
    }
    assert sorted(windows.values())[1:] == [64] * (len(windows) - 1)


def test_mixing_meets_the_targets(docs):
    rows = mixing.planned(docs).select("doc.doc_id", "doc.source", "size", "targets", "whole", "part").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len(WORD.findall(TEXTS[r.doc_id] or "")) and r.whole * r.size + r.part <= 3 * r.size
        taken[r.source] += r.whole * r.size + r.part
        target[r.source] = r.targets[0]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = [r.text for r in mixing.mix(docs).collect()]
    assert sum(len(WORD.findall(t or "")) for t in mixed) == sum(taken.values())


def test_pipeline_mixes_whole_texts(spark, docs):
    plan = mixing.planned(docs).select("doc.source", "size", "targets", "part").collect()
    assert any(0 < r.part < r.size for r in plan)
    target, longest, taken = {r.source: r.targets[0] for r in plan}, Counter(), Counter()
    for r in plan:
        longest[r.source] = max(longest[r.source], r.size)
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        assert r.text == TEXTS[r.doc_id]
        taken[r.source] += len(WORD.findall(r.text or ""))
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in target)


def test_flow_serves_overlapping_sources_before_it_repeats():
    flow = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10})
    assert flow == {(("a",), "a"): 10, (("a", "b"), "a"): 0, (("a", "b"), "b"): 10}


def test_quality_counts(docs):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert found[i].word_chars == sum(map(len, words))


def test_language_model_base_score_and_whole_probability(docs):
    model = language_model.train(docs.select("text"))
    tokens = [[*WORD.findall((t or "").lower()), None] for t in TEXTS]
    counts = Counter(w for own in tokens for w in own)
    total, size = sum(counts.values()), len(counts)
    found = by_id(language_model.score(docs, model))
    for i, own in enumerate(tokens):
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in own))
    after_one = np.stack([np.full(size + 1, 3), np.arange(-1, size)], axis=1).ravel()
    assert model.probabilities(after_one, np.full(size + 1, 2))[1::2].sum() == pytest.approx(1)


@pytest.mark.parametrize("shard_rows", [language_model.SHARD_ROWS, 20])
def test_language_model_counts_every_pair(docs, monkeypatch, shard_rows):
    monkeypatch.setattr(language_model, "SHARD_ROWS", shard_rows)
    tokens = [[*WORD.findall((t or "").lower()), None] for t in TEXTS]
    pairs = Counter(pair for own in tokens for pair in zip(["", *own], own))
    seen, before = Counter(), Counter(word for _, word in pairs)
    for (first, _), n in pairs.items():
        seen[first] += n

    def discount(counts):
        kinds = Counter(counts.values())
        found = language_model.discounts(np.array([kinds[k] for k in range(1, 5)]))
        return lambda n: found[min(n, 3)]

    of_pair, of_word = discount(pairs), discount(before)
    spare = sum(map(of_word, before.values())) / len(pairs) / (len(before) + 1)
    held_back = Counter()
    for (first, _), n in pairs.items():
        held_back[first] += of_pair(n)

    def probability(first, word):
        lower = (before[word] - of_word(before[word])) / len(pairs) + spare
        return (pairs[first, word] - of_pair(pairs[first, word]) + held_back[first] * lower) / seen[first]

    found = by_id(language_model.score(docs, language_model.train(docs.select("text"))))
    for i, own in enumerate(tokens):
        assert found[i].score == pytest.approx(sum(math.log10(probability(*pair)) for pair in zip(["", *own], own)))


def test_licenses(spark):
    texts = ["Under the MIT License or the GNU General Public License.", "Licensed under CC BY-NC 4.0.", None, "license mit"]
    rows = by_id(license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(rows[i].base_labels, rows[i].first_word, rows[i].last_word) for i in range(4)] == [("gpl,mit", 2, 7), ("", None, None), ("", None, None), ("", None, None)]
    assert rows[1].labels == "cc-by-nc"


def test_notice_of_three_words_is_found_by_itself(spark):
    texts = ["Made up, 2020. All rights reserved.", "All rights reserved. " * 3, "All rights are given", "all rights", "reserved all rights"]
    rows = by_id(license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i].labels for i in range(5)] == ["all-rights-reserved"] * 2 + [""] * 3
    assert [(n.first_word, n.end_word) for n in rows[1].notices] == [(0, 3), (3, 6), (6, 9)]


def test_only_runs_of_notices_leave_the_text():
    texts = ["plain words " * 5000, None, "Made up, 2020. All rights reserved. " + "plain words " * 5000]
    found = license_scan.shared_runs(pd.Series(texts))
    assert [list(at) for at in found["at"]] == [[], [], [3]]
    assert [len(runs) for runs in found["run"]] == [0, 0, 1]


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x": "allow", "http://example.net/de/": "block", "https://x.example.com/de/#a": "block",
        "http://notexample.com/de/": None, "http://y.org/fr/": "allow", "http://y.net": None, "no url": None, None: None,
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    for i, verdict in enumerate(urls.values()):
        assert (found[i].rule is None) == (verdict is None) and found[i].verdict == (verdict or "allow")


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the of and river stone walks slowly home again".split(), k=60)) for _ in range(300)]
    poor = ["###! " * rng.randint(5, 60) for _ in range(100)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + poor)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality_classifier.classify(table.drop("quality"), table.drop("text")).collect()
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.predicted == int(r.doc_id < 300) for r in held) >= 0.95 * len(held)


OPERATORS = {
    "exact": exact_dedup.deduplicate,
    "near": near_dedup.near_duplicates,
    "suffix": suffix_dedup.remove_repeats,
    "pack": lambda df: packing.pack(df, packing.vocabulary_path()),
    "mix": mixing.planned,
    "rules": quality_rules.judge,
    "licenses": license_scan.scan,
    "model": lambda df: language_model.score(df, language_model.train(df.select("text"))),
    "classifier": lambda df: quality_classifier.classify(df, df.selectExpr("doc_id", "1 as quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_awkward_rows(name, docs, awkward):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    rows = OPERATORS[name](awkward).count()
    assert rows == (4 if name == "exact" else 5)
