import base64
import gzip
import hashlib
import json
import zlib

from strayflow.llm.derivatives import derive_records
from strayflow.llm.queries import read_table
from strayflow.llm.warc import WarcRecord, digest, read_archives, write_archives
from tests.llm.corpus import get_executed_plan, generate_text

# The crawl data in this file is synthetic, and some records are deliberately corrupted.
PAGE = "<title>Café</title><meta name=robots content=all><p>Déjà <a href='/a?b&amp;c'>vu</a><script>no</script><p>Fin"
TEXT = "Déjà vu\nFin"
HTML = "Content-Type: text/html"


def response(page_id, body: bytes, *headers: str, **fields) -> bytes:
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"http://example.org/{page_id}",
        "WARC-Payload-Digest": digest(body),
    }
    return bytes(
        WarcRecord.build(
            default_fields | fields,
            "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body,
        )
    )


def table(spark, records):
    return spark.createDataFrame(
        [(record, "clash") for record in records], "record binary, problem string"
    )


def verify_record_block(row) -> bytes:
    """Validate a derived record's framing and digest against the WARC spec and return its content block."""
    header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    assert (
        fields["WARC-Block-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(rest[:-4]).digest()).decode()
    )
    assert (fields["WARC-Record-ID"], fields["WARC-Refers-To"]) == (
        row.record_id,
        row.refers_to,
    )
    return rest[:-4]


def test_metadata_and_conversion_records_reference_source_response(spark):
    source = response(
        1, PAGE.encode(), HTML, "Set-Cookie: a", "Set-Cookie: b,", " folded"
    )
    derived_df = derive_records(table(spark, [source, source]))
    assert "Exchange" not in get_executed_plan(derived_df)
    metadata, conversion, *duplicates = derived_df.collect()
    assert (
        duplicates == [metadata, conversion]
        and metadata.record_id != conversion.record_id
    )
    for row in (metadata, conversion):
        assert row[2:5] == (
            "<urn:test:1>",
            "http://example.org/1",
            "2024-05-06T07:08:09Z",
        )
        assert (row.source_payload_digest, row.problem) == (digest(PAGE.encode()), None)
    assert verify_record_block(conversion).decode() == TEXT
    assert (
        WarcRecord.parse(bytes(metadata.record))["warc-concurrent-to"]
        == conversion.record_id
    )
    envelope = json.loads(verify_record_block(metadata))["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == WarcRecord.parse(source).headers
    )
    payload = envelope["Payload-Metadata"]
    assert payload["Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b, folded"]]
    assert payload["Block-Digest-Valid"] and payload["Payload-Digest-Valid"]
    assert payload["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "all"}],
        "Links": [{"path": "A@/href", "url": "/a?b&c"}],
    }


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    gzipped = gzip.compress(PAGE.encode())
    long_text = generate_text(300_000, 0)
    chunked = b"%x;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        20,
        gzipped[:20],
        len(gzipped) - 20,
        gzipped[20:],
    )
    sources = [
        response(
            0, chunked, HTML, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        response(
            1, zlib.compress(PAGE.encode())[2:-4], HTML, "Content-Encoding: deflate"
        ),
        response(2, PAGE.encode("latin-1"), f"{HTML}; charset=ISO-8859-1"),
        response(3, f"<meta charset=cp1252>{PAGE}".encode("cp1252")),
        response(4, PAGE.encode("utf-16"), HTML, "Transfer-Encoding: chunked"),
        response(5, TEXT.encode(), "Content-Type: text/plain; charset=hex"),
        response(6, f"<p>{long_text}".encode(), HTML),
        response(7, b"", HTML),
    ]
    rows = (
        derive_records(table(spark, sources))
        .filter("record_type = 'conversion' AND problem IS NULL")
        .collect()
    )
    assert [verify_record_block(row).decode() for row in rows] == [TEXT] * 6 + [
        long_text,
        "",
    ]


def test_reports_corrupt_records_and_skips_non_responses(spark):
    sources = [
        None,
        b"junk",
        response(2, PAGE.encode(), HTML)[:-20],
        response(3, b"", **{"WARC-Record-ID": None}),
        response(4, b"", **{"WARC-Type": "request"}),
        response(
            5,
            b"\x89PNG",
            "Content-Type: image/png",
            **{"WARC-Payload-Digest": "sha1:" + "0" * 40},
        ),
        response(6, b"\xff not gzip", HTML, "Content-Encoding: gzip"),
        response(7, b"?", HTML, "Content-Encoding: br", **{"WARC-Target-URI": None}),
    ]
    assert [
        (row.record_type, row.problem)
        for row in derive_records(table(spark, sources)).collect()
    ] == [
        *(
            (None, problem)
            for problem in ("not_a_record", "not_a_record", "cut_short", "no_record_id")
        ),
        *(
            ("metadata", problem)
            for problem in ("digest_mismatch", "undecodable_body", "unknown_encoding")
        ),
    ]
    assert derive_records(table(spark, [])).count() == 0


def test_archives_round_trip_with_one_gzip_member_per_record(
    spark, data_root, tmp_path
):
    pages = read_table(spark, str(data_root / "sf0.001"), "pages").collect()
    sources = [response(page.page_id, page.html.encode(), HTML) for page in pages]
    sources += [
        response("nested", bytes(range(256)) + sources[0]),
        response("large", bytes(17 << 20)),
    ]
    write_archives(
        table(spark, [*sources, None]), str(tmp_path / "crawl"), records_per_file=4
    )
    members = []
    for file in (tmp_path / "crawl").glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    reloaded_df = read_archives(spark, str(tmp_path / "crawl"))
    assert sorted(members) == [
        b"",
        *sorted(sources),
    ], "the large record is followed by an empty member"
    assert sorted(bytes(row.record) for row in reloaded_df.collect()) == sorted(sources)
    assert derive_records(reloaded_df).filter(
        "record_type = 'conversion'"
    ).count() == len(pages)


def test_recovers_readable_records_from_corrupt_archives(spark, tmp_path):
    first = response(1, PAGE.encode(), HTML)
    second = response(2, generate_text(500, 0).encode(), HTML)
    (tmp_path / "plain.warc").write_bytes(first + b"junk\r\n" + second + second[:-50])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-300]
    )
    rows = derive_records(read_archives(spark, str(tmp_path))).collect()
    assert (
        sum(row.record_type == "conversion" for row in rows)
        == sum(bool(row.problem) for row in rows)
        == 3
    )
