"""Finding credentials in texts, also where they are hidden below layers of encoding.

Each text is the first of its layers. A layer is searched for credentials; then its URL escapes, its Unicode escapes
and its base64 runs, all unpacked if compressed, are decoded into further layers, until nothing new appears. A layer that
was seen before at the same place is not followed again, so encodings that lead back to each other end. Every character
of a layer carries the span of the original text that it came from.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.text import text_slices

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")  # greedy runs, so the same as runs of any length that are long enough
_HEX = re.compile(r"[0-9a-f]{24,}")

_URL = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
_UNICODE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
# Compressed data written as escapes; some of its bytes may stand as they are.
_ESCAPE = r"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}"
_PACKED = re.compile(rf"""(?i:%1f%8b|\\x1f\\x8b|(?:x|%78|\\x78)(?:%|\\x)(?:01|5e|9c|da)|(?:B|%42|\\x42)(?:Z|%5a|\\x5a)(?:h|%68|\\x68))(?:{_ESCAPE}|[^\s"'<>\\%])++""")
_BREAK = r"[\x20\t]*(?:\r\n?|\n)[\x20\t>]*"
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{16,}}+|[A-Za-z0-9+/_-]++(?={_BREAK}[A-Za-z0-9+/_-]{{16}}))={{0,2}}")
_NEXT_LINE = re.compile(rf"""{_BREAK}([A-Za-z0-9+/_-]++={{0,2}})(?=[\x20\t]*(?:[\r\n]|\Z)|["'`<)\]}};])""")
WORD = 16  # a last line shorter than this may be a word after the base64 text
PIECE = 1 << 20  # bytes that are unpacked at a time, so that a text can't exhaust a worker
# The last place where a text can be cut, as neither a credential nor an encoding goes across it.
_CUT = re.compile(r"(?s:.*)(?:[,!?(\[{|*&^$#@~]|[g-z]\x20(?=[A-Za-z]))")

# Any text with a credential or a layer matches this; it runs over whole batches outside Python.
_WORTH_A_LOOK = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
    r"""|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}"""
)
_LOOK = re.compile(_WORTH_A_LOOK)

RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


class Span(NamedTuple):
    """A credential: its place in the text, end exclusive, and its kind as an index of KINDS."""

    start: int
    kind: int
    end: int


class Layer(NamedTuple):
    """A decoded text, and for each character the start and end of what it came from."""

    text: str
    start: np.ndarray
    end: np.ndarray


def plain_secrets(text: str) -> list[Span]:
    """Credentials that stand in the text as it is, by start."""
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _url_bytes(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")


def _code_point(escape: str) -> str:
    point = int(escape[2:], 16)
    return chr(point) if not 0xD800 <= point < 0xE000 else "�"


def _unescape(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with its escapes decoded, or None without any."""
    parts, starts, ends, last = [], [], [], 0
    for m in pattern.finditer(layer.text):
        char = decode(m[0])
        parts += [layer.text[last : m.start()], char]
        starts += [layer.start[last : m.start()], np.full(len(char), layer.start[m.start()])]
        ends += [layer.end[last : m.start()], np.full(len(char), layer.end[m.end() - 1])]
        last = m.end()
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[last:]]), np.concatenate([*starts, layer.start[last:]]), np.concatenate([*ends, layer.end[last:]]))


def _decompressor(head: bytes):
    """A tool for compressed data that begins so, or None."""
    if head[:2] == b"\x1f\x8b":
        return zlib.decompressobj(wbits=31)
    if head[:1] == b"\x78" and head[1:2] in (b"\x01", b"\x5e", b"\x9c", b"\xda"):
        return zlib.decompressobj()
    return bz2.BZ2Decompressor() if head[:3] == b"BZh" else None


def _members(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """What compressed data unpacks to, all members that follow each other, up to anything else or damage."""
    held, tool = b"", None
    for piece in pieces:
        held += piece
        while held:
            if tool is None:
                held = held.lstrip(b"\0")  # members may be padded
                if len(held) < 3:
                    break
                if (tool := _decompressor(held)) is None:
                    return
            more = True
            while more:
                try:
                    out = tool.decompress(held, PIECE)
                except (zlib.error, OSError):
                    return
                if out:
                    yield out
                held = getattr(tool, "unconsumed_tail", b"")
                more = not tool.eof and (held or len(out) == PIECE)
            if tool.eof:
                held, tool = tool.unused_data, None


def _unpack(pieces: Iterator[bytes], outer: tuple[bytes, ...] = ()) -> Iterator[bytes]:
    """Undo compressions, as many as there are. Data that unpacks to itself ends."""
    head = next(pieces, b"")
    while len(head) < 3 and (more := next(pieces, b"")):
        head += more
    if head in outer:
        return
    if _decompressor(head):
        inner = _members(chain([head], pieces))
        if first := next(inner, b""):
            yield from _unpack(chain([first], inner), (*outer, head))
            return
    yield head
    yield from pieces


def _texts(pieces: Iterable[bytes]) -> Iterator[str]:
    """The pieces as texts, cut where nothing that can be found is cut. Bytes that are no text stay as surrogates."""
    decoder, held = codecs.getincrementaldecoder("utf-8")("surrogateescape"), []
    for piece in pieces:
        text = decoder.decode(piece)
        if cut := _CUT.match(text):
            yield "".join([*held, text[: cut.end()]])
            held, text = [], text[cut.end() :]
        held.append(text)
    yield "".join([*held, decoder.decode(b"", True)])


def _base64_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of lines that make up base64 texts: each run alone, and runs with those on the next lines.

    Wrapped lines are equally long, but for the first, which may follow other text, and the last. So a block begins
    wherever the length changes, and a line of other text before it does no harm.
    """
    inside = -1
    for m in _BASE64.finditer(text):
        yield [m.span()]
        begun, inside = m.start() == inside, -1
        line = None if m[0].endswith("=") else _NEXT_LINE.match(text, m.end())
        if line and len(line[1]) == len(m[0]):
            inside = line.start(1)
        if line and not begun:
            block, width = [m.span()], max(len(m[0]), len(line[1]))
            while line:
                block.append(line.span(1))
                ended = len(line[1]) < width or line[1].endswith("=")
                line = None if ended else _NEXT_LINE.match(text, line.end())
                line = line if line and len(line[1]) <= width else None
            yield block


def _bytes_of(text: str) -> np.ndarray:
    """How many bytes each character was decoded from; bytes that are not UTF-8 are surrogates."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((code >= 0xDC80) & (code < 0xDD00), 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))


def _base64_layers(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What the lines decode to, in pieces if it was compressed, without those in which nothing can be found."""
    body = "".join(layer.text[i:j] for i, j in lines).rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    start, end = layer.start[[i for i, _ in lines]], layer.end[[j - 1 for _, j in lines]]
    packed = _decompressor(data) and next(_members([data]), b"")
    if packed or len(lines) == 1:
        parts = (data[i : i + PIECE] for i in range(0, len(data), PIECE))
        for text in _texts(_unpack(parts)) if packed else [data.decode("utf-8", "surrogateescape")]:
            if _LOOK.search(text):
                yield Layer(text, np.broadcast_to(start[0], len(text)), np.broadcast_to(end[-1], len(text)))
        return
    text = data.decode("utf-8", "surrogateescape")
    if not _LOOK.search(text):
        return
    size = _bytes_of(text)
    after = np.cumsum(size)
    edges = np.cumsum([j - i for i, j in lines])
    first, last = (np.searchsorted(edges, at, "right") for at in ((after - size) * 4 // 3, (after * 8 - 1) // 6))
    if lines[-1][1] - lines[-1][0] < WORD:
        rest = int(np.searchsorted(last, len(lines) - 1))
        if not all(c.isprintable() or c.isspace() for c in text[rest:]):
            text, first, last = text[:rest], first[:rest], last[:rest]
    yield Layer(text, start[first], end[last])


def _escaped_layers(layer: Layer) -> Iterator[Layer]:
    """What compressed data in URL or Unicode escapes unpacks to, in pieces, without those in which nothing can be found."""
    for m in _PACKED.finditer(layer.text):
        data = re.sub(_ESCAPE.encode(), lambda e: bytes.fromhex(e[0][-2:].decode()), m[0].encode("utf-8", "surrogatepass"))
        for text in _texts(_members(data[i : i + PIECE] for i in range(0, len(data), PIECE))):
            if _LOOK.search(text):
                yield Layer(text, np.broadcast_to(layer.start[m.start()], len(text)), np.broadcast_to(layer.end[m.end() - 1], len(text)))


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The layers right below this one, each made when it is asked for."""
    for pattern, decode in ((_URL, _url_bytes), (_UNICODE, _code_point)):
        if new := _unescape(layer, pattern, decode):
            yield new
    yield from _escaped_layers(layer)
    for lines in _base64_blocks(layer.text):
        yield from _base64_layers(layer, lines)


def _key(layer: Layer) -> tuple[bytes, int, int]:
    """Tells layers apart by text and place, without keeping the text."""
    return hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.start[0]), int(layer.end[-1])


def secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Credentials in the text as it is, and these with the ones found in decoded layers, both by start."""
    base = plain_secrets(text)
    if not (_URL.search(text) or _UNICODE.search(text) or _BASE64.search(text)):
        return base, base
    found = set(base)
    places = np.arange(len(text) + 1)
    whole = Layer(text, places[:-1], places[1:])
    work, seen = [_decoded(whole)], {_key(whole)}
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
        elif new.text and (key := _key(new)) not in seen:
            seen.add(key)
            work.append(_decoded(new))
            found |= {Span(int(new.start[s]), kind, int(new.end[e - 1])) for s, kind, e in plain_secrets(new.text)}
    return base, sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): credentials by kind, a digest of their spans, and all spans.

    Counts and digest are of credentials that stand in the text as it is; ``spans`` also has those found in decoded
    layers. Spans are kind:start:end in code points, joined by commas. A null text counts as empty and has none.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = ([], [])
        for batch, texts in text_slices(batches):
            look = pc.match_substring_regex(texts, _WORTH_A_LOOK).to_pylist()
            found = [secrets(texts[i].as_py()) if there else nothing for i, there in enumerate(look)]
            counts = [pa.array([sum(s.kind == k for s in base) for base, _ in found], pa.int64()) for k in range(3)]
            digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([_listed(every) for _, every in found], pa.string())
            columns = [batch.column(0).cast(pa.int64()), *counts, digests, spans]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(scan, RESULT)


def hide_secrets(text: str, mark: str = "[secret]") -> str:
    """The text with every credential, encoded ones too, replaced by ``mark``."""
    parts, last = [], 0
    for start, _, end in secrets(text)[1]:
        if start >= last:
            parts += [text[last:start], mark]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced, and ``n_chars``, if there, counted anew; null texts stay."""

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            look = pc.match_substring_regex(texts, _WORTH_A_LOOK).to_pylist()
            clean = pa.array([hide_secrets(t) if there else t for t, there in zip(texts.to_pylist(), look)], pa.string())
            place = batch.schema.get_field_index("text")
            kept = pc.if_else(pc.is_valid(batch.column(place)), clean, None)
            batch = batch.set_column(place, batch.schema.field(place), kept.cast(batch.schema.field(place).type))
            if (place := batch.schema.get_field_index("n_chars")) >= 0:
                field = batch.schema.field(place)
                batch = batch.set_column(place, field, pc.utf8_length(kept).cast(field.type))
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    return scan_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
