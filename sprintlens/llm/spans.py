"""Labelled character spans found in texts, as the scanners return them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

Span = tuple[str, int, int]  # kind, start, end (exclusive), in characters


def described(spans: Sequence[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_report(
    documents: DataFrame, make_finder: Callable[[], Callable[[str], list[Span]]], base: Sequence[str], added: Sequence[str]
) -> DataFrame:
    """Count and describe the spans that a finder sees in every whole text.

    ``make_finder`` is called once per task. Returns ``doc_id``, a count
    ``n_<kind>`` for each ``base`` kind, ``base_sha256`` (digest of the described
    base spans) and ``spans`` (all of them). Spans are ordered by start, then by
    kind as listed. Null texts count as empty; every row of a repeated doc_id is
    returned; other columns are ignored.
    """
    order = {kind: place for place, kind in enumerate([*base, *added])}
    names = ["doc_id", *(f"n_{kind}" for kind in base), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            counts: list[list[int]] = [[] for _ in base]
            digests, texts = [], []
            for text in batch.column(1):
                found = sorted(find(text.as_py() or ""), key=lambda span: (span[1], order[span[0]], span[2]))
                own = [span for span in found if order[span[0]] < len(base)]
                for kind, column in zip(base, counts):
                    column.append(sum(span[0] == kind for span in own))
                digests.append(hashlib.sha256(described(own).encode()).hexdigest())
                texts.append(described(found))
            columns = [batch.column(0), *(pa.array(column, pa.int64()) for column in counts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.string()), pa.array(texts, pa.string())], names)

    schema = ", ".join(["doc_id long", *(f"n_{kind} long" for kind in base), "base_sha256 string", "spans string"])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def masked(text: Column, make_finder: Callable[[], Callable[[str], list[Span]]]) -> Column:
    """The text with every found span replaced by its kind in angle brackets; null stays null."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = make_finder()

        def clean(value: str | None) -> str | None:
            parts, done = [], 0
            for kind, start, end in sorted(find(value), key=lambda span: (span[1], -span[2])) if value else ():
                if start >= done:
                    parts += [value[done:start], f"<{kind}>"]
                done = max(done, end)
            return "".join([*parts, value[done:]]) if parts else value

        for texts in batches:
            yield pa.array([clean(text.as_py()) for text in texts], pa.string())

    return mask(text)
