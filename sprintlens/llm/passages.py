"""Removal of repeated passages with phrase automata.

Every window of ``WINDOW`` words owns one phrase, the five of its words with the
smallest hash, so equal windows own equal phrases. The job has three steps over
the same shards of documents, which are shuffled once:

1. List the phrases that windows own; those seen in more than one place recur.
2. Compile the recurring phrases of each shard into an Aho-Corasick automaton
   and stream the shard's documents through it. Every window whose phrase is hit
   is a candidate and leaves its digest; digests seen twice are repeated windows.
3. Remove all words that a repeated window covers.

An automaton holds only phrases that occur in its shard, so the work grows with
the corpus and not with shards times documents. A shard sends each phrase and
digest once, so a passage in very many documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

WINDOW, PHRASE = 35, 5
#: Bytes of text in a shard, which one task holds at a time; a longer document is taken whole.
SHARD_BYTES = 1 << 24
#: Bytes of text that are hashed together; a longer document is taken whole.
BLOCK_BYTES = 1 << 20
PLACE_BITS = np.uint64(20)
PLACES = np.uint64((1 << 20) - 1)
BASE, SECOND_BASE, THIRD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        values = np.full(count, factor, np.uint64)
        values[:1] = 1
        both.append(np.cumprod(values, dtype=np.uint64))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of every run ``values[start:end]``, independent of where it starts."""
    factors, inverses = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * factors[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


class Block:
    """Some documents with hashes of their words and windows.

    ``text`` holds all words with one space on either side, a line break behind
    each document. ``windows`` lists the first words of all windows that lie in
    one document; ``owned`` is the first word of each one's phrase.
    """

    def __init__(self, documents: list[list[bytes]]) -> None:
        self.text = b"".join(b" %b \n" % b" ".join(words) for words in documents)
        letters = np.frombuffer(self.text, np.uint8)
        space = np.concatenate([[True], IS_SPACE[letters]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.counts = np.array([len(words) for words in documents])
        self.words = run_hashes(letters.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BASE)
        first = np.arange(max(0, len(self.words) - PHRASE + 1))
        phrases = run_hashes(self.words, first, first + PHRASE, SECOND_BASE)
        places = (phrases & ~PLACES) | (first.astype(np.uint64) & PLACES)
        least = sliding_minimum(places, WINDOW - PHRASE + 1)
        document = np.repeat(np.arange(len(documents)), self.counts)
        self.windows = np.flatnonzero(document[: len(least)] == document[WINDOW - 1 :]) if len(least) else first[:0]
        ahead = (least[self.windows] - self.windows.astype(np.uint64)) & PLACES
        self.owned = self.windows + ahead.astype(np.int64)

    def phrases(self) -> list[bytes]:
        """The phrases that windows own, one per place, with the spaces around them."""
        places = np.unique(self.owned)
        return [self.text[start - 1 : end + 1] for start, end in zip(self.starts[places], self.ends[places + PHRASE - 1])]

    def digests(self, windows: np.ndarray) -> np.ndarray:
        """95 bits for each of the windows, as pairs of signed integers."""
        pairs = [run_hashes(self.words, windows, windows + WINDOW, base) for base in (SECOND_BASE, THIRD_BASE)]
        pairs[1] >>= np.uint64(33)
        return np.stack(pairs, axis=1).view(np.int64)


def blocks(texts: pa.ChunkedArray) -> Iterator[tuple[list[list[bytes]], Block]]:
    """The words of the texts, in blocks of bounded size."""
    some, size = [], 0
    for text in texts.cast(pa.binary()):
        value = text.as_py() or b""
        some.append(value.split())
        size += len(value)
        if size >= BLOCK_BYTES:
            yield some, Block(some)
            some, size = [], 0
    if some:
        yield some, Block(some)


def owned_phrases(shard: pa.Table) -> pa.Table:
    """Phrases that the shard's windows own, each once, and whether it has several places."""
    seen: dict[bytes, bool] = {}
    for _, block in blocks(shard["text"]):
        for phrase in block.phrases():
            seen[phrase] = phrase in seen
    number = shard["shard"][0].as_py()
    return pa.table(
        {"phrase": pa.array(seen, pa.binary()), "shard": pa.array([number] * len(seen), pa.int32()), "several": pa.array(seen.values(), pa.bool_())}
    )


def candidate_windows(shard: pa.Table, recurring: pa.Table) -> pa.Table:
    """Digests of the shard's windows whose phrase recurs, each once, and whether it has several places."""
    found = [np.zeros((0, 2), np.int64)]
    if len(shard) and len(recurring):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in recurring["phrase"]:
            automaton.add_word(phrase.as_py().decode("latin-1"))
        automaton.make_automaton()
        for _, block in blocks(shard["text"]):
            hits = np.fromiter((end for end, _ in automaton.iter(block.text.decode("latin-1"))), np.int64)
            hit = np.zeros(len(block.words) + 1, bool)
            hit[np.searchsorted(block.ends, hits) - PHRASE + 1] = True
            found.append(block.digests(block.windows[hit[block.owned]]))
    digests, counts = unique_pairs(np.concatenate(found))
    number = shard["shard"][0].as_py() if len(shard) else 0
    return pa.table(
        {"digest": digests[:, 0], "check": digests[:, 1].astype(np.int32), "shard": np.full(len(digests), number, np.int32), "several": counts > 1}
    )


def unique_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a table of two columns, sorted, and how often each occurs."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(axis=1)])[: len(pairs)])
    return pairs[first], np.diff(first, append=len(pairs))


def without_repeated(shard: pa.Table, repeated: pa.Table) -> pa.Table:
    """The shard's documents without the words that repeated windows cover."""
    known = np.sort(repeated["digest"].to_numpy())
    counts, removed, kept = [], [], []
    for documents, block in blocks(shard["text"]) if len(shard) else ():
        edges = np.zeros(len(block.words) + 1, np.int64)
        if len(known) and len(block.windows):
            digests = block.digests(block.windows)[:, 0]
            place = np.minimum(np.searchsorted(known, digests), len(known) - 1)
            covering = block.windows[known[place] == digests]
            edges[covering] += 1
            edges[covering + WINDOW] -= 1
        keep = np.cumsum(edges)[:-1] == 0
        at = 0
        for words in documents:
            own = keep[at : at + len(words)]
            at += len(words)
            counts.append(len(words))
            removed.append(len(words) - int(own.sum()))
            kept.append(b" ".join(words if own.all() else compress(words, own.tolist())))
    return pa.table(
        {
            "doc_id": shard["doc_id"].combine_chunks(),
            "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )


def seen_elsewhere(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key comes from several shards or has several places in one.

    A shard has one row per key, so no key has more rows than there are shards.
    """
    same = Window.partitionBy(*key)
    counted = rows.withColumn("shards", F.count("*").over(same)).withColumn("any", F.max("several").over(same))
    return counted.where("shards > 1 or any").select("shard", key[0])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word covered by a window of 35 words that also starts anywhere else.

    Takes ``doc_id`` and ``text`` (other columns are ignored); words are
    separated by ASCII white space. Windows lie in one document and are judged
    on the input, so all copies of a passage go. Returns a row per document:
    ``doc_id, n_words, n_removed`` and ``kept_text``, the kept words joined by
    one space. Null texts have no words; rows that repeat a doc_id are documents
    of their own. An empty table gives an empty result.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(total // SHARD_BYTES + 1)).cast("int")
    shards = documents.select("doc_id", "text", shard.alias("shard")).repartition("shard")
    phrases = shards.groupBy("shard").applyInArrow(owned_phrases, "phrase binary, shard int, several boolean")
    recurring = seen_elsewhere(phrases, ["phrase"])
    windows = shards.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        candidate_windows, "digest long, check int, shard int, several boolean"
    )
    repeated = seen_elsewhere(windows, ["digest", "check"])
    return shards.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        without_repeated, "doc_id long, n_words long, n_removed long, kept_text string"
    )
