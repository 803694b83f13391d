"""Convert web pages to and from WARC 1.1 records, deduplicating identical payloads with revisit records."""

from pyspark.sql import DataFrame

from varloom.frames import with_columns, aggregate_by
from varloom.functions.text import literal
from varloom.operators.joins import LookupTable, skew_join

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets of Spark's conv and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest_sql(payload: str) -> str:
    """Return SQL for the upper-case base-32 SHA-1 of a binary expression. Ten hex digits map to eight base-32 digits."""
    groups = ", ".join(
        f"lpad(conv(substr(hex, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    digits = f"transform(array(sha1({payload})), hex -> concat({groups}))[0]"
    return f"translate({digits}, '{_CONV_DIGITS}', '{_BASE32_DIGITS}')"


def _record_id_sql(page_id: str) -> str:
    """Return SQL for a deterministic name-based UUID, so a revisit can derive its response's id without a lookup."""
    hex_digest = f"md5(concat_ws(':', STRING({page_id}), content_key))"
    return f"regexp_replace({hex_digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _header_block_sql(first_line: str, fields: dict[str, str]) -> str:
    """Return SQL for a binary header block, including the trailing blank line. Null fields are omitted."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"BINARY(concat_ws('\r\n', '{first_line}', {lines}, '', ''))"


def _surt_key_sql(url: str) -> str:
    """Return SQL for the SURT sort key used by archive indexes: lower case, no scheme, and host labels reversed."""
    normalized_url = (
        rf"regexp_replace(lower({url}), r'^[a-z][a-z0-9+.-]*://(?:www\d*\.)?|#.*', '')"
    )
    reversed_host = rf"array_join(reverse(split(regexp_extract({normalized_url}, '^[^/?]*', 0), r'\.')), ',')"
    return f"concat({reversed_host}, ')/', regexp_replace({normalized_url}, '^[^/?]*/?', ''))"


def build_warc_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a WARC ``record`` for each ``page_id, url, html`` row, along with its ``url, url_key, date, mime, digest``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and the others become revisits. Smaller payloads are always responses. ``captured_at`` is a UTC timestamp
    such as ``2024-01-01T00:00:00Z``.

    A null ``html`` becomes an empty payload and a missing ``url`` becomes ``about:blank``. Spaces and control
    characters in URLs are replaced with ``%20``. Null ids sort lowest, and duplicate rows produce duplicate records of
    the same type.
    """
    keyed_pages = pages.selectExpr(
        "page_id",
        r"regexp_replace(coalesce(nullif(url, ''), 'about:blank'), r'[\x00-\x20\x7F]', '%20') AS url",
        "BINARY(coalesce(html, '')) AS payload",
        "sha2(coalesce(html, ''), 256) AS content_key",
    )
    large_pages = keyed_pages.where(f"length(payload) >= {min_revisit_bytes}")
    duplicates = (
        aggregate_by(
            large_pages, ["content_key"], response_id="max(page_id)", n="count(*)"
        )
        .where("n > 1")
        .drop("n")
    )
    df = with_columns(
        LookupTable(duplicates, ["content_key"]).attach(
            keyed_pages, "response_id", how="left"
        ),
        is_revisit="response_id IS NOT NULL AND NOT page_id <=> response_id",
        digest=f"concat('sha1:', {payload_digest_sql('payload')})",
        date=literal(captured_at),
    )
    http_headers = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "length(payload)",
    }
    df = with_columns(
        df,
        block=f"concat({_header_block_sql('HTTP/1.1 200 OK', http_headers)}, IF(is_revisit, X'', payload))",
    )
    warc_headers = {
        "WARC-Type": "IF(is_revisit, 'revisit', 'response')",
        "WARC-Record-ID": _record_id_sql("page_id"),
        "WARC-Date": "date",
        "WARC-Target-URI": "url",
        "WARC-Page-ID": "page_id",
        "WARC-Payload-Digest": "digest",
        "WARC-Profile": f"IF(is_revisit, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(is_revisit, {_record_id_sql('response_id')}, NULL)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "length(block)",
    }
    return df.selectExpr(
        "url",
        f"{_surt_key_sql('url')} AS url_key",
        "date",
        "IF(is_revisit, 'warc/revisit', 'text/html') AS mime",
        "digest",
        rf"concat({_header_block_sql('WARC/1.1', warc_headers)}, block, BINARY('\r\n\r\n')) AS record",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its referenced response, and add that response's ``page_id`` as ``original``.

    Requires ``record_type``, ``record_id``, ``refers_to`` and ``page_id``. Revisits with no matching response get nulls.
    """
    aggregations = {f"_original_{name}": f"any_value(`{name}`)" for name in columns}
    responses = records.where("record_type = 'response'").withColumn(
        "refers_to", records["record_id"]
    )
    originals = aggregate_by(
        responses, ["refers_to"], original="max(page_id)", **aggregations
    )
    revisits = skew_join(
        records.where("record_type = 'revisit'"), originals, ["refers_to"], "left"
    )
    resolved = with_columns(revisits, **dict(zip(columns, aggregations))).drop(
        *aggregations
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )
