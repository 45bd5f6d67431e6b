"""Removal of byte strings that occur more than once, by sorting suffixes to a limited depth.

Two suffixes belong together if their first ``DEPTH`` bytes are equal, so they
are put in order by most-significant-digit passes that stop at that depth. Each
pass looks at a longer piece of every suffix and drops those whose piece occurs
nowhere else; the groups left after the last pass are exactly the repeated strings.

A pass takes neighbouring suffixes of a text together. Such a stretch has a digit,
a string that lies in all of its suffixes and is found from any one of them.
Stretches whose digit occurs once are done, and so are those whose digit always
comes with the same stretch: they are repeated as a whole or not at all. Only where
different stretches share a digit, the next pass cuts them into shorter ones with
longer digits, until each is a single suffix and its digit all ``DEPTH`` bytes.

Texts are shuffled once, into shards of bounded size. A shard sends each stretch
once, however often it holds it, and every count starts with partial sums, so text
found in a third of all documents makes no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sprintlens.llm.passages import mixed, powers, sliding_minimum, unique_pairs
from sprintlens.session import materialize

DEPTH, GRAM = 400, 128
SHARD_BYTES = 1 << 24
#: Bytes of text that are hashed together; a longer document is taken whole.
BLOCK_BYTES = 1 << 17
#: Low bits of a digit hold its place, so that of equal digits the first one counts.
PLACES = np.uint64((1 << 31) - 1)
#: Suffixes in a stretch, by pass; those of the first pass are as long as their digit is the least.
WIDTHS = None, 16, 1
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
PIECES = "digit long, digest long, check int, shard int, several boolean"


@lru_cache(4)
def cached_powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(base, count)


class Suffixes:
    """The suffixes of some texts that are at least ``DEPTH`` bytes long.

    ``places`` tells where the least hashed string of ``GRAM`` bytes within each one's depth starts.
    """

    def __init__(self, texts: list[bytes]) -> None:
        letters = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
        size = 1 << max(17, len(letters).bit_length())
        self.factors = [cached_powers(base, size) for base in BASES]
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(letters * factors[: len(letters)])]) for factors, _ in self.factors]
        owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        self.starts = np.flatnonzero(owner[: max(0, len(owner) - DEPTH + 1)] == owner[DEPTH - 1 :])
        self.grams = self.hashes(np.arange(max(0, len(letters) - GRAM + 1)), GRAM, 0)
        least = sliding_minimum(self.grams & ~PLACES | np.arange(len(self.grams), dtype=np.uint64), DEPTH - GRAM + 1)
        self.places = (least[self.starts] & PLACES).astype(np.int64)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int, base: int) -> np.ndarray:
        """Hash of the strings that start there, wherever that is."""
        sums, inverses = self.sums[base], self.factors[base][1]
        return mixed((sums[starts + lengths] - sums[starts]) * inverses[starts])

    def stretches(self, width: int | None, chosen: np.ndarray) -> "Stretches":
        """Cut the chosen suffixes into stretches of at most ``width``."""
        starts, places = self.starts[chosen], self.places[chosen]
        new = places[1:] != places[:-1]
        if width:
            step = (places - starts) // width
            new |= step[1:] != step[:-1]
        first = np.flatnonzero(np.concatenate([[True], new])[: len(starts)])
        return Stretches(self, width, starts[first], places[first], np.diff(first, append=len(starts)))

    def judged(self, passes: list[tuple[int | None, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes known to be repeated after some passes, and those that are left for the next one.

        A pass is its width and the sorted digests of repeated and of unsure stretches.
        """
        repeated, chosen = [np.zeros(0, np.int64)], np.arange(len(self.starts))
        for width, certain, unsure in passes:
            found = self.stretches(width, chosen)
            digests = found.hashes(0).view(np.int64)
            repeated.append(chosen[np.repeat(known(digests, certain), found.sizes)])
            chosen = chosen[np.repeat(known(digests, unsure), found.sizes)]
        return np.concatenate(repeated), chosen


class Stretches:
    """Neighbouring suffixes that share a digit."""

    def __init__(self, suffixes: Suffixes, width: int | None, starts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> None:
        self.suffixes, self.width, self.starts, self.places, self.sizes = suffixes, width, starts, places, sizes

    def hashes(self, base: int) -> np.ndarray:
        """Hash of each stretch's whole text."""
        return self.suffixes.hashes(self.starts, self.sizes + DEPTH - 1, base)

    def digits(self) -> np.ndarray:
        if not self.width:
            return self.suffixes.grams[self.places]
        common = self.places - (self.places - self.starts) // self.width * self.width
        return self.suffixes.hashes(common, DEPTH - self.width + 1, 0)


def blocks(shard: pa.Table) -> Iterator[tuple[list[bytes], Suffixes]]:
    """The texts of a shard, in blocks of bounded size."""
    some, size = [], 0
    for text in shard["text"].cast(pa.binary()):
        some.append(text.as_py() or b"")
        size += len(some[-1])
        if size >= BLOCK_BYTES:
            yield some, Suffixes(some)
            some, size = [], 0
    if some:
        yield some, Suffixes(some)


def known(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def passes_of(judged: pa.Table | None) -> list[tuple[int | None, np.ndarray, np.ndarray]]:
    """The passes so far, as :meth:`Suffixes.judged` takes them."""
    if judged is None:
        return []
    digests, numbers, unsure = (judged[name].to_numpy() for name in ("digest", "pass", "unsure"))
    done = range(int(numbers.max(initial=-1)) + 1)
    return [(WIDTHS[n], *(np.sort(digests[(numbers == n) & (unsure == kind)]) for kind in (False, True))) for n in done]


def shard_stretches(shard: pa.Table, width: int | None, judged: pa.Table | None = None) -> pa.Table:
    """Every stretch of the suffixes left in the shard once, with its digit and whether it has several places."""
    digits, found = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    passes = passes_of(judged)
    for _, block in blocks(shard) if len(shard) and (passes or judged is None) else ():
        stretches = block.stretches(width, block.judged(passes)[1])
        digits.append(stretches.digits().view(np.int64))
        found.append(np.stack([stretches.hashes(0), stretches.hashes(1) >> np.uint64(33)], axis=1).view(np.int64))
    digit, whole = np.concatenate(digits), np.concatenate(found)
    order = np.lexsort((whole[:, 1], whole[:, 0]))
    distinct, counts = unique_pairs(whole)
    number = shard["shard"][0].as_py() if len(shard) else 0
    return pa.table(
        {
            "digit": digit[order][np.cumsum(counts) - counts],
            "digest": distinct[:, 0],
            "check": distinct[:, 1].astype(np.int32),
            "shard": np.full(len(distinct), number, np.int32),
            "several": counts > 1,
        }
    )


def without_repeated(shard: pa.Table, judged: pa.Table) -> pa.Table:
    """The shard's documents without the bytes that repeated runs and suffixes cover."""
    passes = passes_of(judged)
    removed, spans, kept = [], [], []
    for texts, block in blocks(shard) if len(shard) else ():
        starts = block.starts[block.judged(passes)[0]]
        edges = np.zeros(sum(map(len, texts)) + 1, np.int32)
        edges[starts] += 1
        edges[starts + DEPTH] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        at = 0
        for text in texts:
            own = gone[at : at + len(text)]
            at += len(text)
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if removed[-1] else text)
    sizes = [len(text) + count for text, count in zip(kept, removed)]
    numbers = {name: pa.array(column, pa.int64()) for name, column in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans))}
    return pa.table({"doc_id": shard["doc_id"].combine_chunks(), **numbers, "kept": pa.array(kept, pa.binary())})


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 400 bytes that also starts anywhere else.

    Takes ``doc_id`` and ``text`` (other columns are ignored). Strings lie in one
    document, may overlap and are judged on the input, so all copies go. Returns a
    row per document: ``doc_id, n_bytes, n_removed, n_spans`` (stretches removed)
    and ``kept``, the remaining bytes, which may end within a character. Null texts
    are empty; rows that repeat a doc_id or have none are documents of their own.
    An empty table gives an empty result.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(total // SHARD_BYTES + 1)).cast("int")
    shards = documents.select("doc_id", "text", shard.alias("shard")).repartition("shard")

    judged = judge(shards.groupBy("shard").applyInArrow(first_pass, PIECES), 0)
    for number in range(1, len(WIDTHS)):
        found = shards.groupBy("shard").cogroup(judged.groupBy("shard")).applyInArrow(later_pass(WIDTHS[number]), PIECES)
        judged = judged.unionByName(judge(found, number))
    return shards.groupBy("shard").cogroup(judged.groupBy("shard")).applyInArrow(
        without_repeated, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def first_pass(shard: pa.Table) -> pa.Table:
    return shard_stretches(shard, WIDTHS[0])


def later_pass(width: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(shard: pa.Table, judged: pa.Table) -> pa.Table:
        return shard_stretches(shard, width, judged)

    return run


def judge(found: DataFrame, number: int) -> DataFrame:
    """Stretches of a pass whose digit occurs again, and whether it comes with different ones (``unsure``) or always the same."""
    found, whole = materialize(found), F.struct("digest", "check")
    digits = found.groupBy("digit").agg(
        (F.min(whole) < F.max(whole)).alias("unsure"), ((F.count("*") > 1) | F.max("several")).alias("again")
    )
    again = found.select("digit", "shard", "digest").join(digits.where("again"), "digit")
    return materialize(again.select("shard", "digest", "unsure", F.lit(number).alias("pass")))
