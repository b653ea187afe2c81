"""Metadata and plain-text records derived from WARC responses.

For every response record two more are built: a ``metadata`` record with the source's HTTP
headers, payload digest, title and links, and a ``conversion`` record with the page's
plain text. Both name the response in ``WARC-Refers-To`` and carry digests of their own
blocks, so the three can be stored apart and still be joined and verified.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose text is not shown, and elements that start a new line.
HIDDEN = {"script", "style", "noscript", "template"}
BLOCKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4",
          "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "title", "tr", "ul"}

#: The start of a comment, a declaration, or a tag with its whole quoted values. A tag that never ends reaches to the end.
TAG = re.compile(r"""<!--|<[!?][^>]*>|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)
                 (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?P<close>>|\Z)""", re.VERBOSE)

ATTRIBUTE = re.compile(r"""([^\s/=>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")
CLOSED = {name: re.compile(rf"</{name}[^>]*>", re.IGNORECASE) for name in HIDDEN}

#: The start of an address up to its path, and paths that need no resolving against one.
SITE = re.compile(r"https?://[A-Za-z0-9.:-]+(?=[/?#]|$)")
PLAIN_PATH = re.compile(r"/(?:[\w-][^\s/?#;.]*)?")

#: What the time of capture is taken for where a source has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD = T.StructType([T.StructField(n, t) for n, t in (
    ("warc_type", T.StringType()), ("record_id", T.StringType()), ("refers_to", T.StringType()),
    ("block_digest", T.StringType()), ("content_length", T.LongType()), ("record", T.StringType()))])


def _clean(parts: list[str]) -> str:
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def _href(attributes: str) -> str:
    """The first ``href`` among a tag's attributes, as written."""
    for name, double, single, bare in ATTRIBUTE.findall(attributes):
        if name.lower() == "href":
            return double or single or bare
    return ""


def read_page(html: str) -> tuple[str, str, list[str]]:
    """Plain text (one line for each block of the page), title, and link targets as written.

    Comments and the contents of ``HIDDEN`` elements are left out; an element or comment
    that is never closed hides the rest of the page.
    """
    text, title, links = [], [], []
    into, at, last = text, 0, html.rfind(">") + 1  # no tag ends further on
    while tag := TAG.search(html, at, last):
        closing, name, rest, close = tag.groups()
        if close == "":
            break
        into.append(html[at:tag.start()])
        at = tag.end()
        if not name:
            if tag[0] == "<!--":
                close = html.find("-->", at)
                at = close + 3 if close >= 0 else len(html)
            continue
        name = name.lower()
        if name in BLOCKS:
            text.append("\n")
        into = title if name == "title" and not closing else text
        if closing:
            continue
        if name in HIDDEN:
            close = CLOSED[name].search(html, at, last)
            at = close.end() if close else len(html)
        elif name == "a":
            links.append(unescape(_href(rest)))
    into.append(html[at:].partition("<!--")[0])
    return _clean(text), _clean(title).replace("\n", " "), [link for link in links if link]


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()


def _field(name: str, value: str | None) -> str:
    """One header line; line breaks in a value cannot start another."""
    if value is None:
        return ""
    return f"{name}: {re.sub('[\r\n]+', ' ', value) if '\n' in value or '\r' in value else value}\r\n"


def _record(kind: str, source: dict, content_type: str, block: str) -> dict:
    body = block.encode("utf-8")
    found = digest(body)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']} {found}').urn}>"
    head = "".join(_field(k, v) for k, v in (
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"] or UNKNOWN_DATE),
        ("WARC-Block-Digest", found), ("Content-Type", content_type), ("Content-Length", str(len(body)))))
    return {"warc_type": kind, "record_id": record_id, "refers_to": source["record_id"], "block_digest": found,
            "content_length": len(body), "record": f"WARC/1.1\r\n{head}\r\n{block}"}


def derive(source: dict) -> list[dict]:
    """The metadata and conversion records of one response."""
    html = source["body"] or ""
    text, title, links = read_page(html)

    site = SITE.match(source["target_uri"] or "")

    def target(link: str) -> str:
        if site and PLAIN_PATH.fullmatch(link):
            return site[0] + link
        try:
            return urljoin(source["target_uri"] or "", link)
        except ValueError:  # such as a broken IPv6 host
            return link

    headers = [line.partition(":") for line in (source["http_headers"] or "").splitlines() if ":" in line]
    fields = [("payload-digest", digest(html.encode("utf-8"))), ("title", title or None),
              *((f"source-{name.strip().lower()}", value.strip()) for name, _, value in headers),
              *(("outlink", target(link)) for link in dict.fromkeys(links))]
    return [_record("metadata", source, "application/warc-fields", "".join(_field(k, v) for k, v in fields)),
            _record("conversion", source, "text/plain; charset=utf-8", text)]


@F.arrow_udf(T.ArrayType(RECORD))
def _derived(responses: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(f.name, pa.int64() if f.name == "content_length" else pa.string()) for f in RECORD]))
    return pa.array((derive(r.as_py()) for r in responses), kind)


def responses(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Response records of crawled pages (``key``, ``url``, ``html``) without stored headers.

    The record id follows from the key, address and page, so a page gets it every time.
    """
    name = F.sha1(F.to_json(F.struct(F.col(key), "url", "html")))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        key, F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"), F.col("html").alias("body"))


def derivatives(source: DataFrame, key: str = "page_id") -> DataFrame:
    """Two records for each response: its metadata and its plain text.

    ``source`` has ``key``, ``record_id``, ``target_uri``, ``date``, ``http_headers`` and
    ``body``. A null body counts as an empty page; other null fields are left out of the
    records, except the date, for which ``UNKNOWN_DATE`` stands.
    """
    response = F.struct("record_id", "target_uri", "date", "http_headers", "body")
    return source.select(key, _derived(response).alias("records")).select(key, F.inline("records"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as WARC files; each ends with the two line breaks the format asks for."""
    records.select("record").write.option("lineSep", "\r\n\r\n").text(path)
