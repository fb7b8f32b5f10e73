"""Token ids as files of length-delimited binary records, with an index beside them.

A record is the length of its data as eight bytes, a masked CRC-32C of these, the
data, and a masked CRC-32C of the data, all little-endian: the framing of TFRecord
files, which many training frameworks read. The data are the ids of one document, two
bytes each if the vocabulary has at most 65,536 tokens and else four.

The index is a Parquet table with the file, offset and length of every record and the width of its ids.
Reading its rows in any order, in any number of tasks, reads the records in that order.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.checksums import masked_checksums
from marketlake.llm.common import documents, stored
from marketlake.llm.word_ids import word_ids
from marketlake.session import new_run_folder

END_ID = 1
ID_BYTES = 4
VOCABULARY_FILE = "word_bpe_49k.json"
HEAD, FOOT = "<QI", "<I"
HEAD_BYTES, FOOT_BYTES = 12, 4
FRAME_BYTES = HEAD_BYTES + FOOT_BYTES
RECORDS_AT_ONCE = 256
READ_AT_ONCE = 1 << 22

INDEX = "doc_id long, file string, offset long, length long, width int, start long"


def framed(data: list[bytes]) -> list[bytes]:
    """Each byte string as a whole record."""
    lengths = [struct.pack("<Q", len(d)) for d in data]
    checks = zip(masked_checksums(lengths).tolist(), masked_checksums(data).tolist())
    return [struct.pack(HEAD, len(d), of_length) + d + struct.pack(FOOT, of_data) for d, (of_length, of_data) in zip(data, checks)]


def unframed(records: list[bytes]) -> list[bytes]:
    """The data of whole records; fails if a length or checksum does not fit."""
    data = [record[HEAD_BYTES:-FOOT_BYTES] for record in records]
    if framed(data) != records:
        raise ValueError("a record is damaged")
    return data


def write_records(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to ``folder`` in ascending order of ``doc_id`` and return the index.

    Each document is closed by ``end_id``. Record files lie in ``records``, their names in
    the order of the documents; the index, ``doc_id, file, offset, length, width, start``, lies in
    ``index``. ``start`` counts the ids of all documents before. Null ids come first, null
    and empty texts are their end id alone, and rows that repeat an id are written each time.
    An empty table gives an empty index.

    Each attempt of a task writes a file of its own and the index names those of the
    attempts that counted, so a lost executor leaves at most a file that no row names.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        end = end_id.to_bytes(words.width, "little")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tfrecord"
        files, path = FileSystem.from_uri(f"{folder}/records")
        offset = place = 0
        out = None
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, RECORDS_AT_ONCE):
                    doc_ids, texts = batch.slice(first, RECORDS_AT_ONCE).columns
                    records = framed([words.of_text(text or b"") + end for text in texts.to_pylist()])
                    if out is None:
                        files.create_dir(path)
                        out = files.open_output_stream(f"{path}/{name}")
                    out.write(b"".join(records))
                    offsets, places = [], []
                    for record in records:
                        offsets.append(offset)
                        places.append(place)
                        offset += len(record)
                        place += (len(record) - FRAME_BYTES) // words.width
                    lengths = [after - before for before, after in zip(offsets, [*offsets[1:], offset])]
                    same = [pa.array([value] * len(records), kind) for value, kind in ((part, "int32"), (name, "string"), (words.width, "int32"))]
                    columns = [doc_ids, *same, *map(pa.array, (offsets, lengths, places))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "file", "width", "offset", "length", "start"])
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # The hash spreads rows that repeat one id; equal rows are alike, so a repeated task writes the same.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    in_files = "doc_id long, part int, file string, width int, offset long, length long, start long"
    written = stored(ordered.mapInArrow(write, in_files), "record_places")

    # One row per file, however many documents there are.
    totals = written.groupBy("part").agg(F.sum((F.col("length") - FRAME_BYTES) / F.col("width")).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    start = (F.col("base") + F.col("start")).alias("start")
    index = written.join(F.broadcast(bases), "part").select("doc_id", "file", "offset", "length", "width", start)
    index.write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every record of a folder written by ``write_records``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the records that ``index`` names, in the order of its rows.

    ``ids`` are little-endian 32-bit numbers. Records that follow each other in a file
    are read in one go. A damaged record ends the job.
    """

    def runs(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[int]]]:
        """Neighbouring records as file, offset and their lengths."""
        file, start, end, lengths = "", 0, -1, []
        for name, offset, length in places:
            if lengths and (name != file or offset != end or end - start >= READ_AT_ONCE):
                yield file, start, lengths
                lengths = []
            if not lengths:
                file, start = name, offset
            lengths.append(length)
            end = offset + length
        if lengths:
            yield file, start, lengths

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(f"{folder}/records")
        for rows in batches:
            for first in range(0, rows.num_rows, RECORDS_AT_ONCE):
                batch = rows.slice(first, RECORDS_AT_ONCE)
                doc_ids, starts, widths, *places = batch.columns
                records = []
                # Rows of one run of the loop mostly lie in one file, which stays open meanwhile.
                for name, of_file in groupby(runs(list(zip(*(p.to_pylist() for p in places)))), key=lambda run: run[0]):
                    with files.open_input_file(f"{path}/{name}") as file:
                        for _, offset, lengths in of_file:
                            data, at = file.read_at(sum(lengths), offset), 0
                            for length in lengths:
                                records.append(data[at : at + length])
                                at += length
                numbers = (np.frombuffer(d, dtype=f"<u{w}") for d, w in zip(unframed(records), widths.to_pylist()))
                ids = pa.array([n.astype("<u4").tobytes() for n in numbers], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids, starts, ids], ["doc_id", "start", "ids"])

    return index.select("doc_id", "start", "width", "file", "offset", "length").mapInArrow(read, "doc_id long, start long, ids binary")


def vocabulary_path() -> str:
    """The vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents of a folder as records and tell what the files hold."""
    target = new_run_folder(spark, "records")
    records = read_records(write_records(documents(spark, folder), vocabulary_path(), target), target)
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens")
    return records.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
