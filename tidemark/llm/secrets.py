"""Secrets in texts, also where they are encoded.

A text is scanned for credentials of three kinds. Then its encoded parts are
unwrapped and scanned too: percent-encoding, Unicode escapes, Base64 and
compressed data in it. Every unwrapped layer may hold further ones, so layers wait
on a work list until none is new; a layer that was seen before at the same place, as
in data that decompresses to itself, is not opened again. A find in a layer is
reported where its encoded form stands in the text, at every place if it is repeated.

Base64 may be wrapped: lines of digits that follow each other are read as one run. It
may also follow other digits, as in the path of a URL, so a run is decoded from each
of its first four digits, one of which is in step, and compressed data is looked for
anywhere in the result. Decoded bytes need not be UTF-8: each becomes one character,
as finds and encodings are all ASCII.

Compressed data of any size is scanned, in pieces that overlap. ``unopened`` counts
compressed data inside such a layer that goes on beyond its piece: only the part in the
piece is scanned.

NULL texts count as empty. Repeated rows are scanned one by one. An empty table gives no
rows.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = re.compile("passw|secret|token|key", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: A percent sign, however often it was itself encoded.
SIGN = "%(?:25)*"
PERCENT = re.compile(
    f"{SIGN}(?:[0-7][0-9A-Fa-f]|(?:[Cc][2-9A-Fa-f]|[Dd][0-9A-Fa-f]){SIGN}[89ABab][0-9A-Fa-f]|[Ee][0-9A-Fa-f](?:{SIGN}[89ABab][0-9A-Fa-f]){{2}})"
)
PERCENT_BYTE = re.compile(f"{SIGN}([0-9A-Fa-f]{{2}})")
ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|\\u\{([0-9A-Fa-f]{1,5})\}|\\U(000[0-9A-Fa-f]{5}|0010[0-9A-Fa-f]{4})"
)
#: How compressed data starts where its bytes are written with percent signs or escapes, and how it goes on.
WRITTEN = re.compile(r"%1f%8b%08|\\x1f\\x8b\\x08|(?:x|%78|\\x78)(?:%|\\x)(?:01|5e|9c|da)", re.IGNORECASE)
WRITTEN_BYTE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\([abfnrtv0'\"\\])|([ -~])")
SHORT_ESCAPES = dict(zip("abfnrtv0'\"\\", b"\a\b\f\n\r\t\v\0'\"\\"))
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
DIGITS = re.compile(r"[A-Za-z0-9+/_-]+")
#: How gzip and zlib data starts.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
#: The shortest find has 14 characters, and no encoding of one has fewer or any that are not ASCII.
READABLE = re.compile(rb"[\t-\r -~]{14}")
#: Bytes that opened data is scanned in at once, and those that a piece shares with the one before.
PIECE, OVERLAP = 1 << 26, 1 << 16

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def scan(text: str) -> set[Span]:
    """The finds in one layer, where they stand in it."""
    found = {(m.start(), 1, m.end()) for m in ACCESS.finditer(text)} | {(m.start(), 2, m.end()) for m in HEX.finditer(text)}
    if ASSIGN_WORDS.search(text):
        found |= {(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8}
    return found


@dataclass
class Layer:
    """A text, and how it came out of the layer around it.

    ``at`` lists where decoded stretches start, ``ends`` where they end, and
    ``source`` the stretches of the outer layer that they stand for. Everything
    between them was copied.
    """

    text: str
    outer: Layer | None = None
    at: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    source: list[tuple[int, int]] = field(default_factory=list)
    #: The bytes that the text stands for, one for each character, if it was decoded from data.
    data: bytes = b""
    #: Whether the data goes on in another layer.
    cut: bool = False

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where a stretch of this layer stands in the outermost text."""
        layer = self
        while layer.outer is not None:
            start, end = layer._outside(start)[0], layer._outside(end - 1)[1]
            layer = layer.outer
        return start, end

    def _outside(self, position: int) -> tuple[int, int]:
        i = bisect_right(self.at, position) - 1
        if i < 0:
            return position, position + 1
        if position < self.ends[i]:
            return self.source[i]
        moved = position - self.ends[i] + self.source[i][1]
        return moved, moved + 1


@dataclass
class Decoded(Layer):
    """Data from a run of Base64 digits; a byte stands for the digits that hold its bits.

    ``at`` lists how many digits are before each line, ``source`` where the lines are.
    """

    skipped: int = 0

    def _outside(self, position: int) -> tuple[int, int]:
        digits = [self.skipped + (8 * position + bit) // 6 for bit in (0, 7)]
        lines = [bisect_right(self.at, digit) - 1 for digit in digits]
        first, last = (self.source[line][0] + digit - self.at[line] for line, digit in zip(lines, digits))
        end = self.source[-1][1]
        # The padding belongs to the last digit.
        return first, end if not self.outer.text[last + 1 : end].strip("=") else last + 1


def replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match decoded; None if there is no match."""
    parts, last, length, new = [], 0, 0, Layer("", layer)
    for m in pattern.finditer(layer.text):
        value = decode(m)
        parts += [layer.text[last : m.start()], value]
        length += m.start() - last
        new.at.append(length)
        length += len(value)
        new.ends.append(length)
        new.source.append(m.span())
        last = m.end()
    if not parts:
        return None
    new.text = "".join(parts) + layer.text[last:]
    return new


def _percent(m: re.Match) -> str:
    return bytes.fromhex("".join(PERCENT_BYTE.findall(m[0]))).decode("utf-8", "replace")


def _escape(m: re.Match) -> str:
    return chr(int(m[1] or m[2] or m[3] or m[4], 16))


def _may_hold_finds(data: bytes) -> bool:
    return bool(READABLE.search(data) or COMPRESSED.search(data))


def _decoded(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """What a run of Base64 digits may stand for."""
    lines = [m.span() for m in DIGITS.finditer(layer.text, *run.span())]
    at = [0, *accumulate(end - start for start, end in lines)][:-1]
    lines[-1] = lines[-1][0], run.end()
    digits = "".join(DIGITS.findall(run[0])).translate({45: 43, 95: 47})
    for skipped in range(4):
        whole = len(digits) - ((len(digits) - skipped) % 4 == 1)
        data = base64.b64decode(digits[skipped:whole] + "=" * (-(whole - skipped) % 4))
        if _may_hold_finds(data):
            yield Decoded(data.decode("latin-1"), layer, at, source=lines, data=data, skipped=skipped)


def _written(layer: Layer) -> Iterator[Layer]:
    """Compressed data whose bytes are written out in the text."""
    end = 0
    for start in WRITTEN.finditer(layer.text):
        if start.start() < end:
            continue
        data, end = bytearray(), start.start()
        while byte := WRITTEN_BYTE.match(layer.text, end):
            code, end = byte[1] or byte[2], byte.end()
            data.append(int(code, 16) if code else SHORT_ESCAPES[byte[3]] if byte[3] else ord(byte[4]))
        yield Layer(data.decode("latin-1"), layer, [0], [len(data)], [(start.start(), end)], bytes(data))


def _decompressed(layer: Layer, piece: int) -> Iterator[Layer | None]:
    """The gzip and zlib data in a layer, opened piece by piece; None for data that goes on beyond the layer."""
    end = 0
    for m in COMPRESSED.finditer(layer.data):
        if m.start() < end:
            continue
        opener, rest, before = zlib.decompressobj(47), memoryview(layer.data)[m.start() :], b""
        pieces = 0
        try:
            while rest and not opener.eof:
                opened = before + opener.decompress(rest, piece)
                rest, pieces = opener.unconsumed_tail, pieces + 1
                used = len(layer.data) - len(opener.unused_data)
                if _may_hold_finds(opened):
                    source = [(m.start(), used)]
                    yield Layer(opened.decode("latin-1"), layer, [0], [len(opened)], source, opened, cut=bool(rest))
                before = opened[-OVERLAP:]
        except zlib.error:
            if not pieces:
                continue
        if opener.eof:
            end = used
        elif layer.cut:
            yield None


def encoded_layers(layer: Layer, piece: int) -> Iterator[Layer | None]:
    """What one layer unwraps to; None for data that is not all there."""
    if "%" in layer.text:
        yield replaced(layer, PERCENT, _percent) or layer
    if "\\" in layer.text:
        yield replaced(layer, ESCAPE, _escape) or layer
    for m in BASE64.finditer(layer.text):
        yield from _decoded(layer, m)
    if not layer.data and ("%" in layer.text or "\\" in layer.text):
        yield from _written(layer)
    yield from _decompressed(layer, piece)


def find_secrets(text: str, piece: int = PIECE) -> tuple[set[Span], set[Span], int]:
    """Finds in the text itself, those in it and its layers, and how often data was not all there."""
    base = scan(text)
    found, unopened, seen, waiting = set(base), 0, {(text, 0, len(text))}, [Layer(text)]
    while waiting:
        for layer in encoded_layers(waiting.pop(), piece):
            if layer is None:
                unopened += 1
            elif layer.text and (placed := (layer.text, *layer.place(0, len(layer.text)))) not in seen:
                seen.add(placed)
                waiting.append(layer)
                for start, kind, end in scan(layer.text):
                    outer_start, outer_end = layer.place(start, end)
                    found.add((outer_start, kind, outer_end))
    return base, base | _outermost(found), unopened


def _outermost(found: set[Span]) -> set[Span]:
    """Finds without those inside another of their kind, as a layer that is only half decoded gives them."""
    kept, ends = set(), [0] * len(KINDS)
    for start, kind, end in sorted(found, key=lambda f: (f[0], -f[2])):
        if end > ends[kind]:
            kept.add((start, kind, end))
            ends[kind] = end
    return kept


def spans_text(spans: set[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def secrets(text: Column, piece: int = PIECE) -> Column:
    """A struct: how many finds of each kind the text itself has, these finds, all finds, and ``unopened``."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string, unopened long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                base, found, unopened = find_secrets(t or "", piece)
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(3)), spans_text(base), spans_text(found), unopened))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans", "unopened"])

    return of(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document, with a digest of those that are not encoded."""
    found = read_corpus(spark, root, "documents").select("doc_id", secrets(F.col("text")).alias("s"))
    digest = F.sha2(F.col("s.base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", digest, "s.spans", "s.unopened")
