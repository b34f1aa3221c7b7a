import gzip
import hashlib
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from cupel.llm import shards
from cupel.llm.shards import Chunk, write_shards
from cupel.llm.warc import read_warc, write_warc
from tests.llm.corpora import documents, sort_rows, listed, generate_text

SCHEMA = "page_id long, url string, html string"


def read_archive_files(directory):
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


def test_duplicate_payloads_become_revisit_records_referencing_min_page_id(
    any_spark, tmp_path
):
    body = "é" * 50
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (5, "http://a.example/ü x\r\nWARC-Type: revisit", body, None),
        (5, "http://b.example/", body, None),
        (None, "http://c.example/", body, 5),
        (None, None, "only without an id" * 10, None),
        *((n, f"http://d.example/{n}", body, 5) for n in range(6, 40)),
        (6, "http://e.example/", generate_text("long", 100_000), None),
        *(
            (n, "", html, None)
            for html in ("x" * 99, "", None, warc_like_body)
            for n in (1, 2)
        ),
    ]
    write_warc(
        documents(any_spark, [case[:3] for case in cases], SCHEMA), str(tmp_path)
    )
    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_fields = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                original_id,
                *record_fields,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert listed(read_warc(any_spark, str(tmp_path)), *columns) == sort_rows(expected)

    decompressed = b"".join(map(gzip.decompress, read_archive_files(tmp_path).values()))
    [referenced_id] = set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in decompressed


def test_files_are_sorted_size_limited_and_reproducible(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "MIN_SHARD_BYTES", 100_000)
    rows = [
        (n * 7 % 300, f"http://a.example/{n}", generate_text(n, 200))
        for n in range(300)
    ]
    pages = documents(spark, rows, SCHEMA)
    manifest = write_warc(pages, str(tmp_path / "first"), file_bytes=20_000)
    write_warc(pages.repartition(5), str(tmp_path / "second"), file_bytes=20_000)

    files = read_archive_files(tmp_path / "first")
    assert files == read_archive_files(tmp_path / "second")
    assert (
        len({name[:10] for name in files}) > 2
        and max(map(len, files.values())) <= 20_000
    )
    assert listed(manifest, "file", "bytes", "sha256") == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    ids = re.findall(
        rb"\nPage-ID: (\d+)", b"".join(map(gzip.decompress, files.values()))
    )
    assert list(map(int, ids)) == list(range(300))
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "first"))


@pytest.mark.parametrize("failing_attempts", [1, 2])
def test_manifest_is_written_only_on_success(spark, tmp_path, failing_attempts):
    def encode(batches):
        for row_id in (n for batch in batches for n in batch["id"].to_pylist()):
            if row_id == 5 and TaskContext.get().attemptNumber() < failing_attempts:
                raise OSError("disk lost")
            yield Chunk(str(row_id).encode(), 1, 1)

    def write():
        return write_shards(
            spark.range(10),
            ["id"],
            [7],
            str(tmp_path),
            ".txt",
            2,
            encode,
            lambda _: b"",
        )

    if failing_attempts == 1:
        names = [name for (name,) in listed(write(), "file")]
        assert "".join((tmp_path / name).read_text() for name in names) == "0123456789"
    else:
        with pytest.raises(Exception, match="disk lost"):
            write()
        assert not (tmp_path / shards.MANIFEST).exists()


def test_read_detects_payload_digest_mismatch(spark, tmp_path):
    write_warc(
        documents(spark, [(1, "http://a.example/", "genuine")], SCHEMA), str(tmp_path)
    )
    [(name, data)] = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"genuine", b"changed"))
    )
    with pytest.raises(PythonException, match="digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_warc(documents(spark, [], SCHEMA), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
