"""Tests for ZIP, WARC and WACZ handling. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import tracemalloc
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import run_corpus_sql, sort_rows, generate_text
from tests.support import data_dir, diff_tables, values
from varloom.errors import InvalidInputError
from varloom.llm import queries, wacz
from varloom.llm.sql import ARCHIVED_PAGES_SQL
from varloom.llm.wacz import WaczPackages, write_packages
from varloom.llm.warc import build_warc_records, resolve_revisits
from varloom.llm.zip_directory import read_members

DATE = "2024-05-06T07:08:09Z"
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06 é🙂"
EDGE_CASE_PAGES = [
    (1, "http://www.example.org/a b\r\nWARC-Type: x", ADVERSARIAL_PAYLOAD),
    (2, None, ADVERSARIAL_PAYLOAD),
    (3, "", None),
    (4, "https://Blog.example.org/Path?q=1#top", ""),
    (5, "http://example.org/long", generate_text(5, 100_000)),
    (6, "http://example.org/twice", "repeated"),
    (6, "http://example.org/twice", "repeated"),
    (None, "http://example.org/no-id", "repeated"),
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.selectExpr("*", "'x' AS payload", "'x' AS digest")


def make_zip(members, comment=b"", deflated=()):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_external_package(index_name, encode_index=bytes, shift=0):
    """Return the members of a package: two uncompressed WARC records separated by a gap, and their index."""
    template = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 3\r\n\r\n%b\r\n\r\n"
    records = [template % b"one", template % b"two"]
    size = len(records[0])
    entries = [
        {"offset": str(offset + shift), "length": str(size), "filename": "a.warc"}
        for offset in (0, size + 4)
    ]
    index = "!meta 0 {}\n" + "".join(
        f"org,example)/ 2024 {json.dumps(entry)}\n" for entry in entries
    )
    return {
        "archive/a.warc": b"gap!".join(records),
        f"indexes/{index_name}": encode_index(index.encode()),
    }


@pytest.mark.parametrize("zip64_above", [0, 40, 2**31 - 1])
def test_read_members_supports_zip_and_zip64(monkeypatch, zip64_above):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_above)
    members = {"a": b"x" * 100, "é/b": b"PK\x05\x06", "empty": b""}
    content = make_zip(members, comment=b"PK\x05\x06" + b"?" * 30)
    assert (b"PK\x06\x06" in content) == (zip64_above < 100)
    parsed_members = read_members(pa.BufferReader(content))
    assert {
        member.name: content[member.offset :][: member.size]
        for member in parsed_members
    } == members


def test_read_members_supports_offsets_above_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_members(file)
        assert (
            member.offset > 5 << 30
            and file.read_at(member.size, member.offset) == b"away"
        )


@pytest.mark.parametrize(
    "content",
    [b"", b"plain text", make_zip({"a": b"1"})[:-3], make_zip({"a": b"1"})[2:]],
)
def test_read_members_rejects_corrupt_zip(content):
    with pytest.raises(InvalidInputError):
        list(read_members(pa.BufferReader(content)))


def test_archived_pages_with_duplicates_match_reference_sql(spark, tmp_path):
    input_pages = pq.read_table(f"{data_dir('sf0.01')}/pages.parquet").to_pylist()
    duplicates = [
        page | {"page_id": -1 - i} for i, page in enumerate(input_pages[:20] * 3)
    ]
    edge_cases = [
        {"page_id": 10**12 + page_id, "url": url, "html": html}
        for page_id, url, html in EDGE_CASE_PAGES[:6]
    ]
    table = pa.Table.from_pylist(input_pages + duplicates + edge_cases)
    pq.write_table(table, tmp_path / "pages.parquet")
    actual = queries.archived_pages(spark, str(tmp_path)).toArrow()
    assert diff_tables(actual, run_corpus_sql(ARCHIVED_PAGES_SQL, pages=table)) == ""


def test_edge_case_pages_round_trip_and_packages_are_readable_by_standard_tools(
    spark, tmp_path
):
    folder = str(tmp_path / "a folder")
    assert write_packages(
        build_warc_records(
            make_pages_df(spark, EDGE_CASE_PAGES), DATE, min_revisit_bytes=1
        ),
        folder,
    ) == len(EDGE_CASE_PAGES)
    packages = WaczPackages(spark, folder)
    records_df = spark.createDataFrame(
        packages.records(packages.index(split_bytes=97)).toArrow()
    )
    original_by_revisit = {1: 2, None: 6}
    assert values(
        resolve_revisits(records_df, "payload"), "page_id", "original", "payload"
    ) == sort_rows(
        [
            (page_id, original_by_revisit.get(page_id), (html or "").encode())
            for page_id, _, html in EDGE_CASE_PAGES
        ]
    )
    urls = values(records_df.where("page_id <= 2"), "url")
    assert urls == ["about:blank", "http://www.example.org/a%20b%20%20WARC-Type:%20x"]
    filtered_index_df = packages.index().where("url_key = 'org,example,blog)/path?q=1'")
    empty_digest = "sha1:" + base64.b32encode(hashlib.sha1().digest()).decode()
    assert values(
        packages.records(filtered_index_df), "page_id", "headers.warc-payload-digest"
    ) == [(4, empty_digest)]

    for path in (tmp_path / "a folder").iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            index = package.read("indexes/index.cdxj").splitlines()
            assert [line.split()[0] for line in index] == sorted(
                line.split()[0] for line in index
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
    with pytest.raises(FileExistsError):
        write_packages(build_warc_records(make_pages_df(spark, []), DATE), folder)


def test_reads_third_party_packages(spark, tmp_path):
    (tmp_path / "_a.zip").write_bytes(
        make_zip(make_external_package("i.cdx.gz", gzip.compress))
    )
    (tmp_path / "b.wacz").write_bytes(
        make_zip(make_external_package("i.cdxj"), deflated=["indexes/i.cdxj"])
    )
    (tmp_path / "empty.zip").write_bytes(make_zip({}))
    assert values(WaczPackages(spark, str(tmp_path)).records(), "payload") == [
        b"one",
        b"one",
        b"two",
        b"two",
    ]


@pytest.mark.parametrize(
    ("name", "deflated"), [("i.cdxj", True), ("i.cdx.gz", False), ("i.cdx.gz", True)]
)
def test_compressed_index_is_streamed_and_raises_if_truncated(name, deflated):
    index = b"".join(b"%1000d\n" % i for i in range(20_000))
    file = pa.BufferReader(
        make_zip(
            {name: gzip.compress(index) if ".gz" in name else index},
            deflated=[name] * deflated,
        )
    )
    (member,) = read_members(file)
    split = member._asdict() | {"is_plain": False}
    tracemalloc.start()
    n_matching_lines = sum(
        int(line) == i for i, line in enumerate(wacz._iter_index_lines(file, split))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_matching_lines == 20_000 and peak_bytes < len(index) / 10
    with pytest.raises(EOFError):
        list(wacz._iter_index_lines(file, split | {"size": member.size // 2}))


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (
            make_zip(make_external_package("i.cdxj"), deflated=["archive/a.warc"]),
            "not stored",
        ),
        (make_zip(make_external_package("i.txt")), "no index"),
        (make_zip(make_external_package("i.cdxj", shift=1)), "points outside"),
    ],
    ids=["deflated", "unindexed", "misplaced"],
)
def test_invalid_package_error_includes_filename(spark, tmp_path, content, problem):
    (tmp_path / "bad.wacz").write_bytes(content)
    with pytest.raises(
        (InvalidInputError, PySparkException), match=f"bad.wacz.*{problem}"
    ):
        WaczPackages(spark, str(tmp_path)).records().collect()


def test_archived_pages_handles_empty_input(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
