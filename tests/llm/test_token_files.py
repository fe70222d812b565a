import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from feedmill.llm.jobs import TOKENIZER_FILE, store_token_ids, tokenizer_path
from feedmill.llm.tokens import encoding
from feedmill.llm.tokens.seekable import (
    CorruptTokenFile,
    SeekableReader,
    SeekableWriter,
)
from feedmill.llm.tokens.token_files import read_token_files, write_token_files
from tests.llm.corpus import documents, edge_case_rows, prose, with_clashing_columns
from tests.llm.test_byte_bpe import edge_case_texts
from tests.support.tables import assert_same_rows, collect_rows


def load(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer, texts, end_id):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoded.ids, end_id] for encoded in encodings]


def test_job_matches_tokenizers_library(spark, sample):
    doc_ids, texts = zip(
        *sorted((doc["doc_id"], doc["text"]) for doc in sample["documents"])
    )
    token_lists = reference_token_ids(load(), texts, 2)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_lists)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_lists), initial=0),
        map(len, token_lists),
        checksums,
    )
    assert_same_rows(collect_rows(store_token_ids(spark, sample.folder)), expected)


@pytest.mark.parametrize(
    ("name", "end_id", "stored_as"),
    [(TOKENIZER_FILE, 2, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_edge_case_rows_round_trip_and_files_decode_as_standard_zstd(
    spark, tmp_path, name, end_id, stored_as
):
    rows = [*edge_case_rows(), *enumerate(edge_case_texts())]
    folder = str(tmp_path / "out [1]")
    docs = with_clashing_columns(documents(spark, rows), "file")
    manifest = write_token_files(
        docs, folder, load(name), end_id, tokens_per_file=5_000
    )
    actual = collect_rows(read_token_files(spark, folder).orderBy("start"))
    doc_ids, starts, lengths, token_lists = zip(*actual)

    expected = zip(
        (row[0] for row in rows),
        map(tuple, reference_token_ids(load(name), (row[1] for row in rows), end_id)),
    )
    assert_same_rows(zip(doc_ids, map(tuple, token_lists)), expected)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])] and list(starts) == [
        0,
        *accumulate(lengths[:-1]),
    ]
    paths = sorted((tmp_path / "out [1]" / "frames").iterdir())
    stream = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(path.read_bytes() for path in paths))
        .readall()
    )
    assert np.frombuffer(stream, stored_as).tolist() == [
        token for ids in token_lists for token in ids
    ]
    assert manifest.count() == len(paths) > spark.sparkContext.defaultParallelism


def test_reads_only_requested_documents(spark, tmp_path):
    rows = [(i, prose(i, 50)) for i in range(100)]
    write_token_files(documents(spark, rows), str(tmp_path), load(), 2)
    first_path, *other_paths = sorted((tmp_path / "frames").iterdir())
    # Deliberately corrupt the first frame and truncate all other files.
    first_path.write_bytes(b"\0" * 20 + first_path.read_bytes()[20:])
    for path in other_paths:
        path.write_bytes(b"")
    actual_df = read_token_files(spark, str(tmp_path), doc_ids=[1, -5]).select(
        "doc_id", "token_ids"
    )
    assert collect_rows(actual_df) == [
        (1, *reference_token_ids(load(), [rows[1][1]], 2))
    ]
    with pytest.raises(Exception, match="frame 0"):
        read_token_files(spark, str(tmp_path), doc_ids=[0]).count()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), load(), 2)


def test_detects_corrupt_token_id_and_truncated_file():
    writer = SeekableWriter(stream := io.BytesIO(), id_bytes=2, level=3)
    writer.add(7, np.array([0x1234, 0x5678]))
    writer.finish()
    assert SeekableReader(pa.BufferReader(stream.getvalue())).token_ids(0).tolist() == [
        0x1234,
        0x5678,
    ]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        SeekableReader(
            pa.BufferReader(stream.getvalue().replace(b"\x34\x12", b"\x35\x12"))
        ).token_ids(0)
    with pytest.raises(CorruptTokenFile, match="seek table"):
        SeekableReader(pa.BufferReader(stream.getvalue()[:-1]))


def test_task_count_depends_on_input_bytes_not_file_count(spark, tmp_path, monkeypatch):
    for i in range(300):
        pq.write_table(
            pa.table({"doc_id": [i], "text": [prose(i, 200)]}),
            tmp_path / f"{i}.parquet",
        )
    monkeypatch.setattr(encoding, "INPUT_BYTES_PER_TASK", 10_000)
    total_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    assert (
        encoding.choose_encoding_task_count(
            spark.read.parquet(str(tmp_path)).filter("doc_id >= 0")
        )
        == -(-total_bytes // 10_000)
        > 50
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), load(), 2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
