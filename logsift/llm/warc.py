"""Derived web-archive records: metadata and plain text from stored responses.

Every HTTP response gives two records.  The metadata record holds the page's
title, language and outgoing links together with the response's headers; the
conversion record holds the visible text.  Both name the response they refer
to, keep its address, date and payload digest, and have ids made from the
response's id, so a second run gives the same records.

NULL payloads and headers count as empty.  A NULL record id, address or date
leaves its header out.  Repeated responses give repeated records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

RECORD = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, content_type string, content_length bigint, headers string, content string"
)
# A tag pattern is only used on text that ends with ">", so it finds its end at once and long pages take linear time.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BLOCKS = "p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|blockquote|pre|hr"
TAG = re.compile(rf"<(?:/?({BLOCKS})\b|[/!?a-zA-Z])[^>]*>", re.I)
TITLE, TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile("</title", re.I)
PAGE, LANGUAGE = re.compile(r"<html\b[^>]*>", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
ANCHOR, ADDRESS = re.compile(r"<a\b[^>]*>", re.I), re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
LONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def plain(text: str) -> str:
    """``text`` with character references resolved; numbers beyond all characters are cut to eight digits first."""
    return unescape(LONG_NUMBER.sub(r"&#\1", text))


def tagged(html: str) -> str:
    """The part that can hold whole tags."""
    return html[: html.rfind(">") + 1]


def visible_text(html: str) -> str:
    """Text outside of tags, one line per block, white space collapsed."""
    shown = UNSEEN.sub(" ", html)
    head = tagged(shown)
    text = plain(TAG.sub(lambda tag: "\n" if tag[1] else "", head) + shown[len(head) :])
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def title(html: str) -> str | None:
    start = TITLE.search(tagged(html))
    end = start and TITLE_END.search(html, start.end())
    return html[start.end() : end.start()] if end else None


def language(html: str) -> str | None:
    found = (LANGUAGE.search(tag[0]) for tag in PAGE.finditer(tagged(html)))
    return next((match[1] for match in found if match), None)


def links(html: str, base: str | None) -> Iterator[str]:
    """Absolute addresses of the page's links, in order.  A quoted address may hold a ``>``."""
    tags, at = tagged(html), 0
    while tag := ANCHOR.search(tags, at):
        at = tag.end()
        name = ADDRESS.search(tags, tag.start(), at)
        value = name and VALUE.match(html, name.end())
        if value:
            at = max(at, value.end())
            target = plain(value[1] or value[2] or value[3] or "").strip()
            try:
                yield urljoin(base or "", target)
            except ValueError:  # not an address
                yield target


def page_fields(html: str, uri: str | None, http_headers: str) -> str:
    """Metadata as ``name: value`` lines."""
    fields = [(name, plain(value)) for name, value in (("title", title(html)), ("language", language(html))) if value is not None]
    fields += [("http-header", line) for line in http_headers.splitlines() if line.strip()]
    fields += [("outlink", link) for link in dict.fromkeys(links(html, uri))]
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def derived_record(kind: str, content_type: str, content: str, source: dict, source_digest: str) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']} {source['target_uri']}')}>"
    data = content.encode()
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["record_id"],
        "WARC-Target-URI": source["target_uri"], "WARC-Date": source["warc_date"],
        "WARC-Source-Payload-Digest": source_digest, "WARC-Block-Digest": digest(data),
        "Content-Type": content_type, "Content-Length": len(data),
    }
    block = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return (
        kind, record_id, source["record_id"], source["target_uri"], source["warc_date"],
        source_digest, headers["WARC-Block-Digest"], content_type, len(data), block, content,
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """One metadata and one conversion record per response.

    ``responses`` has record_id, target_uri, warc_date, http_headers and
    payload, all text.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for source in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                html = source["payload"] or ""
                own = digest(html.encode())
                fields = page_fields(html, source["target_uri"], source["http_headers"] or "")
                records.append(derived_record("metadata", "application/warc-fields", fields, source, own))
                records.append(derived_record("conversion", "text/plain; charset=utf-8", visible_text(html), source, own))
            yield pd.DataFrame(records, columns=[field.split()[0] for field in RECORD.split(", ")])

    wanted = ["record_id", "target_uri", "warc_date", "http_headers", "payload"]
    return responses.select(*wanted).mapInPandas(derive, RECORD)
