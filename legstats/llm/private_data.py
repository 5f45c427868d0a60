"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find data in its usual spelling.  A character tagger then adds what is
spelt otherwise (``name (at) host (dot) org``, ``10[.]0[.]0[.]1``, a phone number
without its plus sign).  It learns from the corpus itself: the patterns label spans in
excerpts, and these spans are also respelt in other ways.

The tagger reads overlapping windows.  Spans that several windows see are settled for
the whole text: longer ones first, and never over a span of the patterns.  A window
without a digit or an at sign of some form can't hold any of the four kinds, so it is
skipped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legstats.llm.tagger import STEP, WINDOW, Tagger, spans_of, symbols, tags_of

KINDS = ("email", "ip", "card", "phone")

#: Excerpts that the tagger learns from, half of them without a span.
EXCERPTS = 2000
#: Windows tagged at once.
WINDOWS = 1024

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]  # kind, start and end; kinds are numbered from 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = "".join(_DIGITS.findall(text))
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in _DIGITS.findall(text)]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_phone(text: str) -> bool:
    return 8 <= sum(map(len, _DIGITS.findall(text))) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = done + len(text[done:at].rstrip(_LOCAL))
        done = at + 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind, then start.  Per kind matches are leftmost and
    don't overlap; one that fails its check (parts of an IP address up to 255; 16 to 19
    card digits with a right check digit; 8 to 15 phone digits) is left out whole."""
    if not _HINT.search(text):
        return []
    found = [(1, start, end) for start, end in _emails(text)]
    for kind, pattern, check in ((2, _IP, _is_ip), (3, _CARD, _is_card), (4, _PHONE, _is_phone)):
        found += [(kind, *match.span()) for match in pattern.finditer(text) if check(match[0])]
    return found


# Other ways to write each kind, and numbers that are none of them.
def _respelt_email(text: str, pick: random.Random) -> str:
    at, dot = pick.choice([(" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", "."), ("[at]", "[dot]"), ("@", ".")])
    local, _, host = text.partition("@")
    return local + at + host.replace(".", dot)


def _respelt_ip(text: str, pick: random.Random) -> str:
    return pick.choice(["[.]", "(.)", " . ", "."]).join(text.split("."))


def _respelt_card(text: str, pick: random.Random) -> str:
    digits = "".join(_DIGITS.findall(text))
    return pick.choice([".", "/", "  ", "_", "-", " ", ""]).join(digits[i : i + 4] for i in range(0, len(digits), 4))


def _respelt_phone(text: str, pick: random.Random) -> str:
    digits = "".join(_DIGITS.findall(text)).rjust(10, "5")
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "001 {} {} {}", "+1 ({}) {}-{}", "{}/{}-{}"]).format(area, middle, last)


def _harmless(text: str, pick: random.Random) -> str:
    digits = "".join(str(pick.randrange(10)) for _ in range(20))
    return pick.choice(
        [
            f"20{digits[:2]}-0{digits[2]}-1{digits[3]}",
            f"1{digits[0]}.0{digits[1]}.20{digits[2:4]} 1{digits[4]}:3{digits[5]}",
            f"{digits[:1]},{digits[1:4]},{digits[4:7]}.{digits[7:9]}",
            f"{digits[:2]}.{digits[2]}.{digits[3]}",
            digits[: pick.randint(1, 14)],
            f"{pick.getrandbits(160):040x}",
            f"{digits[:3]}-{digits[3:5]}",
        ]
    )


_RESPELL: tuple[Callable[[str, random.Random], str], ...] = (_respelt_email, _respelt_ip, _respelt_card, _respelt_phone)


def lessons(excerpts: list[tuple[str, list[Span]]], rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Tagged windows from excerpts and their spans: as they are, respelt, and with
    harmless numbers in place of the spans."""
    pick, inputs, tags = random.Random(5), [], []
    for text, spans in excerpts:
        for turn in range(rounds if spans else 1):
            parts, moved, done, size = [], [], 0, 0
            for kind, start, end in sorted(spans, key=lambda span: span[1]):
                if start < done:
                    continue
                write = (lambda t, _: t, _RESPELL[kind - 1], _RESPELL[kind - 1], _harmless)[turn % 4]
                word = write(text[start:end], pick)
                parts += [text[done:start], word]
                size += start - done
                if write is not _harmless:
                    moved.append((kind, size, size + len(word)))
                size, done = size + len(word), end
            written = "".join([*parts, text[done:]])
            at = pick.randint(0, max(0, len(written) - WINDOW))
            inputs.append(symbols(written[at : at + WINDOW]))
            tags.append(tags_of([(kind, start - at, end - at) for kind, start, end in moved]))
    return np.array(inputs), np.array(tags)


def _excerpts(texts: DataFrame, amount: int) -> list[tuple[str, list[Span]]]:
    """At most ``amount`` excerpts around digits and at signs, half of them around spans
    of the patterns, chosen from all texts by their hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                hint = _HINT.search(text)
                if not hint:
                    continue
                start = max(0, (spans[0][1] if spans else hint.start()) - WINDOW // 2)
                found.append({"excerpt": text[start : start + 3 * WINDOW // 2], "labelled": bool(spans)})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([("excerpt", pa.string()), ("labelled", pa.bool_())]))

    cuts = texts.select("text").mapInArrow(cut, "excerpt string, labelled boolean")
    order = F.xxhash64("excerpt")
    chosen = [cuts.where(F.col("labelled") == labelled).orderBy(order, "excerpt").limit(amount // 2) for labelled in (True, False)]
    rows = chosen[0].unionByName(chosen[1]).collect()
    return [(row["excerpt"], pattern_spans(row["excerpt"])) for row in rows]


def learnt_tagger(texts: DataFrame, excerpts: int = EXCERPTS, steps: int = 400) -> Tagger | None:
    """A tagger trained on a bounded number of excerpts; None if the patterns find
    nothing to learn from."""
    found = _excerpts(texts, excerpts)
    return Tagger(len(KINDS)).train(*lessons(found), steps=steps) if any(spans for _, spans in found) else None


def _plausible(kind: int, text: str) -> bool:
    """The patterns' checks, as far as they hold for other spellings."""
    if kind == 1:
        return bool(re.search(r"[\w-] ?(?:@|[(\[{] ?at ?[)\]}]) ?[\w-]", text, re.IGNORECASE))
    groups = len(_DIGITS.findall(text))
    return (_is_ip, _is_card, _is_phone)[kind - 2](text) and (kind != 4 or groups > 2)


def added_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """For each text the spans that only the tagger finds."""
    windows = []
    for row, text in enumerate(texts):
        starts = {at for hint in _HINT.finditer(text) for at in (hint.start() // STEP * STEP, hint.start() // STEP * STEP - STEP)}
        windows += [(row, start) for start in sorted(starts) if start >= 0]
    seen: list[set[Span]] = [set() for _ in texts]
    for at in range(0, len(windows), WINDOWS):
        part = windows[at : at + WINDOWS]
        tags = tagger.decode(np.array([symbols(texts[row][start : start + WINDOW]) for row, start in part]))
        for window, kind, start, end in spans_of(tags):
            row, first = part[window]
            cut = (start == 0 and first > 0) or (end == WINDOW and first + WINDOW < len(texts[row]))
            if not cut:
                seen[row].add((kind, first + start, min(first + end, len(texts[row]))))
    return [_settled(*one) for one in zip(texts, seen, known, strict=True)]


def _settled(text: str, seen: set[Span], known: list[Span]) -> list[Span]:
    if not seen:
        return []
    taken, kept = bytearray(len(text)), []
    for _, start, end in known:
        taken[start:end] = b"x" * (end - start)
    for kind, start, end in sorted(seen, key=lambda span: (span[1] - span[2], span)):
        alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        if alone and not any(taken[start:end]) and _plausible(kind, text[start:end]):
            taken[start:end] = b"x" * (end - start)
            kept.append((kind, start, end))
    return sorted(kept)


def private_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, found, added)`` for every row of ``docs`` (``doc_id``, ``text``): what the
    patterns find and what the tagger adds, as lists of ``(kind, start, end)`` in code
    points, by kind in the order of ``KINDS``, then start.

    A null text is empty and holds nothing.  Repeated rows each give a row, and other
    columns are ignored.  Where the patterns find nothing in any text, nothing is added.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tagger = docs.sparkSession.sparkContext.broadcast(learnt_tagger(docs))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("found", spans), ("added", spans)])

    def named(rows: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k - 1], "start": s, "end": e} for k, s, e in row] for row in rows], spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [pattern_spans(text) for text in texts]
            added = added_spans(texts, found, tagger.value) if tagger.value else [[] for _ in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), named(found), named(added)], schema=schema)

    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.mapInArrow(find, f"doc_id long, found {span}, added {span}")
