"""Byte-pair encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
be merged, so a text may be cut there and its fragments encoded on their own;
the concatenated ids are those of the whole text. White space is in no token,
which makes every space such a cut, and fragments between spaces repeat so
often that a bounded cache answers most of them. Long fragments are cut further
at the other forbidden pairs.
"""

from __future__ import annotations

import hashlib
import json
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

CACHED_FRAGMENTS = 600_000
LONG_FRAGMENT = 64
ENCODED_AT_ONCE = 2048
#: ASCII marks that form a pre-token of their own after a word; an apostrophe may start a contraction.
MARKS = string.punctuation.replace("'", "")


class FragmentEncoder:
    """Encodes texts with a vocabulary file whose tokens mark word ends, fragment by fragment.

    ``render`` turns the ids of a fragment into what the caller concatenates;
    its results are cached, at most ``CACHED_FRAGMENTS`` at a time.
    """

    def __init__(self, tokenizer_path: str, render: Callable[[Sequence[int]], object] = tuple) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.suffix = model.get("end_of_word_suffix")
        if not self.suffix or self.tokenizer.decoder is not None:
            raise ValueError("the vocabulary must mark word ends and have no decoder of its own")
        self.path = tokenizer_path
        self.specials = tuple(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.ends = {id for token, id in model["vocab"].items() if token.endswith(self.suffix)}
        pieces = (token.removesuffix(self.suffix) for token in model["vocab"] if token not in self.specials)
        self.inside = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        self.render = render
        self.stays_letter = lru_cache(None)(lambda letter: self.tokenizer.normalizer.normalize_str(letter).isalpha())
        self.cache: dict[bytes, object] = {}
        #: Ids of words as packed numbers, a fifth of the memory of lists.
        self.words: dict[str, bytes] = {"": b""}
        self.id_code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"

    @cached_property
    def inner(self) -> models.BPE:
        """The same merges without word ends, for fragments that end inside a word."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
        return models.BPE(vocab=model["vocab"], merges=merges)

    def encode(self, text: bytes) -> list:
        """The rendered fragments of a UTF-8 text, in order."""
        fragments = text.split()
        if unknown := set(fragments).difference(self.cache):
            if len(self.cache) > CACHED_FRAGMENTS:
                self.cache.clear()
                unknown = set(fragments)
            self._learn(unknown)
        return list(map(self.cache.__getitem__, fragments))

    def _learn(self, fragments: set[bytes]) -> None:
        """Encode new fragments. Words, with closing marks or without, go to the library together.

        A run of letters and a run of marks are one pre-token each, so each ends
        with exactly one word-end token.
        """
        if len(self.words) > CACHED_FRAGMENTS:
            self.words = {"": b""}
        parts = {}
        for fragment in fragments:
            text = fragment.decode("utf-8")
            word = text.rstrip(MARKS)
            if len(text) <= LONG_FRAGMENT and (self._one_run_of_letters(word) or not word):
                parts[fragment] = (word.lower() if word.isascii() else word, text[len(word) :])
            else:
                self.cache[fragment] = self.render(self._pieces(text))
        words = self.words
        self._learn_words(list({part for pair in parts.values() for part in pair}.difference(words)))
        for fragment, (word, marks) in parts.items():
            self.cache[fragment] = self.render(array(self.id_code, words[word] + words[marks]))

    def _one_run_of_letters(self, word: str) -> bool:
        """Whether the library sees only letters; it may part a letter from its accent, which then joins the marks."""
        return word.isalpha() and (word.isascii() or all(map(self.stays_letter, word)))

    def _learn_words(self, words: list[str]) -> None:
        for at in range(0, len(words), ENCODED_AT_ONCE):
            some = words[at : at + ENCODED_AT_ONCE]
            ids = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids
            word: list[int] = []
            known = []
            for id in ids:
                word.append(id)
                if id in self.ends:
                    known.append(word)
                    word = []
            if len(known) != len(some):
                known = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in some]
            self.words.update((word, array(self.id_code, ids).tobytes()) for word, ids in zip(some, known))

    def _pieces(self, text: str) -> list[int]:
        """Ids of a fragment that is no plain word, cut at every forbidden pair if it is long."""
        if len(text) <= LONG_FRAGMENT or any(special in text for special in self.specials):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        ids: list[int] = []
        for token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text)):
            start = 0
            for end in range(1, len(token)):
                if (token[end - 1], token[end]) not in self.inside:
                    ids += [piece.id for piece in self.inner.tokenize(token[start:end])]
                    start = end
            ids += [piece.id for piece in self.tokenizer.model.tokenize(token[start:])]
        return ids


@lru_cache(1)
def shared_encoder(tokenizer_path: str, render: Callable[[Sequence[int]], object] = tuple) -> FragmentEncoder:
    """An encoder that a worker keeps, with its cache, for the tasks that follow."""
    return FragmentEncoder(tokenizer_path, render)


def packed_ids(ids: Sequence[int]) -> bytes:
    """Ids as 32-bit numbers."""
    return array("I", ids).tobytes()


def packed_and_written_ids(ids: Sequence[int]) -> tuple[bytes, bytes]:
    """Ids as 32-bit numbers, and in decimals parted by spaces."""
    return packed_ids(ids), " ".join(map(str, ids)).encode()


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``ids`` (array of int) of every text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            ids = [[id for part in encoder.encode(text.as_py() or b"") for id in part] for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text`` of ``ids``, special tokens included; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        for batch in batches:
            texts = [tokenizer.decode(ids.as_py() or [], skip_special_tokens=False) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the text decoded from them.

    Ids are digested as decimal numbers joined by one space. Null texts count as
    empty; the rows of a repeated doc_id are all returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path, packed_and_written_ids)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                parts = [part for part in encoder.encode(text.as_py() or b"") if part[0]]
                packed, written = zip(*parts) if parts else ((), ())
                ids = array("I", b"".join(packed))
                decoded = encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False).encode()
                rows.append((len(ids), *(hashlib.sha256(side).hexdigest() for side in (b" ".join(written), decoded))))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
