"""Records against a byte-wise checksum, whole-text tokenisation and a round trip."""

from __future__ import annotations

import glob
import os
import random
import struct

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import record_files
from marketlake.llm.checksums import masked_checksums
from marketlake.llm.word_ids import WordIds


def plain_checksum(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    state ^= 0xFFFFFFFF
    return (((state >> 15) | (state << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums():
    rng = random.Random(2)
    strings = [rng.randbytes(n) for n in (0, 1, 2, 3, 4, 5, 63, 64, 65, 128, 1000, 64 * 70 + 3)] + [bytes(300), b"123456789"]
    assert masked_checksums(strings).tolist() == [plain_checksum(s) for s in strings]
    assert masked_checksums([]).tolist() == []


def invented_texts() -> list[str]:
    """Random runs of letters, signs, marks and white space from all of Unicode, and odd texts."""
    rng = random.Random(4)
    common = " \t\n\x0b\x1c .,!?'sStTrReE<|startoftext|>aéÉßΣÅ0"
    texts = []
    for _ in range(3000):
        signs = [rng.choice(common) if rng.random() < 0.7 else chr(rng.randrange(1, 0x3000)) for _ in range(40)]
        texts.append("".join(signs))
    return [*texts, "", " \n", "They're <|endoftext|> end.", "x" * 200_000, "a " * 50_000]


def test_word_by_word_ids_are_those_of_the_whole_text():
    path = record_files.vocabulary_path()
    whole, by_word = Tokenizer.from_file(path), WordIds(path)
    for text in invented_texts():
        want = whole.encode(text, add_special_tokens=False).ids
        assert by_word.of_text(text.encode()) == struct.pack(f"<{len(want)}H", *want), repr(text[:50])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    texts = [*invented_texts()[-40:], None, "twice", "twice"]
    rows = [(i if i % 9 else None, text, "clash", 5) for i, text in enumerate(texts)] + [(3, "another", "clash", 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start int").repartition(5)
    folder = f"file://{tmp_path_factory.mktemp('records')}"
    return rows, folder, record_files.write_records(docs, record_files.vocabulary_path(), folder)


def test_round_trip(written):
    rows, folder, index = written
    tokenizer = Tokenizer.from_file(record_files.vocabulary_path())
    want = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, struct.pack(f"<{len(ids)}I", *ids)))
    for order in ("start", F.rand(7)):  # in order, and shuffled
        got = record_files.read_records(index.orderBy(order), folder).collect()
        assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=repr) == sorted(want, key=repr)
    got = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in want), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:i]) for i in range(len(got))]


def test_files_hold_nothing_but_records(written):
    rows, folder, _ = written
    found = 0
    for name in glob.glob(f"{folder.removeprefix('file://')}/records/*"):
        with open(name, "rb") as file:
            data = file.read()
        at = 0
        while at < len(data):
            (length,) = struct.unpack_from("<Q", data, at)
            assert struct.unpack_from("<I", data, at + 8) == (plain_checksum(data[at : at + 8]),)
            at += 12 + length + 4
            found += 1
        assert at == len(data)
    assert found == len(rows)


def test_damage_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    folder = f"file://{tmp_path}"
    index = record_files.write_records(docs, record_files.vocabulary_path(), folder)
    (name,) = glob.glob(f"{tmp_path}/records/*.tfrecord")
    with open(name, "r+b") as file:
        file.seek(13)
        file.write(b"\x07")
    with pytest.raises(PythonException, match="damaged"):
        record_files.read_records(index, folder).collect()
    assert os.path.getsize(name) == 12 + 3 * 2 + 4


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{tmp_path}"
    assert record_files.read_records(record_files.write_records(docs, record_files.vocabulary_path(), folder), folder).count() == 0
