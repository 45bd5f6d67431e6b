"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to segment it into pieces, computed
by a forward recursion; a text's is the product over its words. Piece
probabilities are fitted by expectation maximisation to word counts of a bounded
sample of labelled documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

UNDETERMINED = "und"
#: Longer runs of letters, as in scripts without spaces, are scored in stretches of so many.
WORD_LETTERS = 64
#: Bound of the training sample: distinct texts per language.
SAMPLE_DOCUMENTS = 1500
FITTING_ROUNDS = 4
FLOOR = 1e-7
#: Factor per letter that keeps products over a word within the range of doubles; scores are given without it.
LIFT = 10**4.5
#: Pieces are known by the checksum of their letters, and most others are told from them by its upper bits.
BASE, SPREAD, FILTER_BITS = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F), 20
CACHED_FRAGMENTS = 300_000
TEXTS_AT_ONCE = 64
IS_LETTER = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def vocabulary_pieces(tokenizer_path: str) -> list[str]:
    """Tokens made of letters only from a byte-level vocabulary file, in lower case and without word-end marks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}
    pieces = set()
    for token in model["vocab"]:
        token = token.removesuffix(model.get("end_of_word_suffix") or "")
        if all(char in byte_of for char in token):
            piece = bytes(byte_of[char] for char in token).decode("utf-8", "replace").lower()
            if piece.isalpha():
                pieces.add(piece)
    return sorted(pieces)


def letter_words(fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each fragment in lower case, as a flat array of 16-bit codes, and its length per fragment.

    Letters beyond 16 bits share one code.
    """
    codes = np.frombuffer("\n".join([*fragments, ""]).lower().encode("utf-32-le", "replace"), np.uint32)
    ends = codes == ord("\n")
    letters = IS_LETTER[codes]
    lengths = np.diff(np.cumsum(letters)[ends], prepend=0)
    return np.minimum(codes[letters], 0xFFFF).astype(np.uint64), lengths


class SegmentedUnigrams:
    """Piece probabilities of several languages and the word scores they give.

    Words are given as letters in one flat array, with the first letter and the
    length of each word, longest first.
    """

    def __init__(self, languages: list[str], pieces: list[str]) -> None:
        self.languages = languages
        self.codes = np.array(sorted({self.code(piece) for piece in pieces}) or [0], np.uint64)
        self.chances = np.full((len(self.codes) + 1, len(languages)), 1 / (len(self.codes) + 1))
        self.powers = np.array([pow(BASE, place, 1 << 64) for place in range(max(map(len, pieces), default=1))], np.uint64)
        self.possible = np.zeros(1 << FILTER_BITS, bool)
        self.possible[self._upper_bits(self.codes)] = True

    @staticmethod
    def code(piece: str) -> int:
        """Checksum of a piece's letters."""
        return sum(min(ord(letter), 0xFFFF) * pow(BASE, place, 1 << 64) for place, letter in enumerate(reversed(piece))) % (1 << 64)

    @staticmethod
    def _upper_bits(codes: np.ndarray) -> np.ndarray:
        return (codes * SPREAD) >> np.uint64(64 - FILTER_BITS)

    def segments(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """For every end 1, 2, ... the pieces of 1, 2, ... letters before it: which words have one, and its number."""
        for end in range(1, int(lengths.max(initial=0)) + 1):
            behind = starts[: np.searchsorted(-lengths, -end, side="right")] + end
            codes = np.zeros(len(behind), np.uint64)
            found = []
            for size in range(1, min(end, len(self.powers)) + 1):
                codes += letters[behind - size] * self.powers[size - 1]
                words = np.flatnonzero(self.possible[self._upper_bits(codes)])
                pieces = np.minimum(np.searchsorted(self.codes, codes[words]), len(self.codes) - 1)
                same = self.codes[pieces] == codes[words]
                found.append((words[same], pieces[same]))
            yield found

    def forward(self, segments: Iterable[list[tuple[np.ndarray, np.ndarray]]], lengths: np.ndarray) -> list[np.ndarray]:
        """Sums over all segmentations of every word's first 0, 1, 2, ... letters, by language.

        A single letter outside the vocabulary has a floor.
        """
        sums = [np.ones((len(lengths), len(self.languages)))]
        for end, found in enumerate(segments, 1):
            total = sums[end - 1][: np.searchsorted(-lengths, -end, side="right")] * (FLOOR * LIFT)
            total[found[0][0]] = 0
            for size, (words, pieces) in enumerate(found, 1):
                total[words] += sums[end - size][words] * (self.chances[pieces] * LIFT**size)
            sums.append(total)
        return sums

    def scores(self, fragments: list[str]) -> np.ndarray:
        """Log-probability of each fragment's letters by language, and the number of letters."""
        letters, counts = letter_words(fragments)
        owner = np.repeat(np.arange(len(fragments)), -(-counts // WORD_LETTERS))
        before = (np.arange(len(owner)) - np.searchsorted(owner, owner)) * WORD_LETTERS
        starts, lengths = (np.cumsum(counts) - counts)[owner] + before, np.minimum(counts[owner] - before, WORD_LETTERS)
        order = np.argsort(-lengths, kind="stable")
        owner, starts, lengths = owner[order], starts[order], lengths[order]
        result = np.zeros((len(fragments), len(self.languages) + 1))
        for end, total in enumerate(self.forward(self.segments(letters, starts, lengths), lengths)):
            own = np.flatnonzero(lengths[: len(total)] == end)
            np.add.at(result[:, :-1], owner[own], np.log(total[own]) - end * np.log(LIFT))
        result[:, -1] = counts
        return result

    def fit(self, counts: dict[str, dict[str, int]]) -> None:
        """Fit piece probabilities to ``{language: {word: count}}``, with words of at most 64 letters."""
        for number, language in enumerate(self.languages):
            letters, lengths = letter_words(list(counts[language]))
            order = np.argsort(-lengths, kind="stable")
            weights = np.fromiter(counts[language].values(), float)[order]
            starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
            segments = list(self.segments(letters, starts, lengths))
            one = SegmentedUnigrams([language], [])
            one.chances = self.chances[:, number : number + 1]
            for _ in range(FITTING_ROUNDS):
                one.chances = one.expected(segments, lengths, weights)
            self.chances[:, number] = one.chances[:, 0]

    def expected(self, segments: list[list[tuple[np.ndarray, np.ndarray]]], lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One round of expectation maximisation for one language: shares of the pieces over all segmentations."""
        before = [total[:, 0] for total in self.forward(segments, lengths)]
        after = [np.zeros(len(total)) for total in before]
        for end, total in enumerate(before):
            # every word counts by its weight, whatever its own probability is
            whole = np.flatnonzero(lengths[: len(total)] == end)
            after[end][whole] = weights[whole] / total[whole]
        used = np.full(len(self.chances), 0.01)
        for end in range(len(segments), 0, -1):
            unknown = np.ones(len(after[end]), bool)
            unknown[segments[end - 1][0][0]] = False
            passed = after[end] * unknown * (FLOOR * LIFT)
            after[end - 1][: len(passed)] += passed
            used[-1] += before[end - 1][: len(passed)] @ passed
            for size, (words, pieces) in enumerate(segments[end - 1], 1):
                passed = self.chances[pieces, 0] * LIFT**size * after[end][words]
                after[end - size][words] += passed
                used += np.bincount(pieces, before[end - size][words] * passed, len(used))
        return (used / used.sum())[:, None]


def training_words(labelled: DataFrame) -> dict[str, dict[str, int]]:
    """Word counts by language from a bounded sample of the distinct texts in ``text`` and ``lang``.

    Words of more than 64 letters count as stretches of 64.
    """
    texts = labelled.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(part) for lang, size in sizes.items() for part in (lang, -(-size // SAMPLE_DOCUMENTS))))
    words = (
        labelled.where(F.pmod(F.xxhash64("text"), share[F.col("lang")]) == 0)
        .select("lang", "text")
        .distinct()
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{WORD_LETTERS}}}"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    counts: dict[str, dict[str, int]] = {}
    for row in words.toLocalIterator():
        counts.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return counts


def train(labelled: DataFrame, tokenizer_path: str) -> SegmentedUnigrams:
    """Fit a model to rows with ``text`` and ``lang``; rows where either is null are left out.

    At most about 1500 distinct texts per language are used, with all their words.
    Without a labelled word the model knows no language.
    """
    counts = training_words(labelled.where("text is not null and lang is not null").select("text", "lang"))
    model = SegmentedUnigrams(sorted(counts), vocabulary_pieces(tokenizer_path))
    model.fit(counts)
    return model


def predict(documents: DataFrame, model: SegmentedUnigrams) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the probability, 0 to 1) to the documents.

    Only ``text`` is looked at. A null text, one without a letter, and every
    text under a model without languages gets ``und`` with score 0. Columns of
    the same names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        languages = own.languages
        cache: dict[bytes, int] = {}
        table = np.zeros((0, len(languages) + 1))

        def learn(unknown: list[bytes]) -> None:
            nonlocal table
            rows = own.scores([fragment.decode("utf-8") for fragment in unknown])
            first = len(cache)
            cache.update(zip(unknown, range(first, first + len(unknown))))
            if len(table) < len(cache):
                table = np.concatenate([table[:first], np.zeros((len(cache) + first // 2, rows.shape[1]))])
            table[first : len(cache)] = rows

        def some(texts: pa.Array) -> Iterator[tuple[str, float]]:
            words = [(text.as_py() or b"").split() for text in texts]
            if unknown := set().union(*words).difference(cache):
                if len(cache) > CACHED_FRAGMENTS:
                    cache.clear()
                    unknown = set().union(*words)
                learn(list(unknown))
            for own_words in words:
                rows = np.fromiter(map(cache.__getitem__, own_words), np.int64, len(own_words))
                total = table[rows].sum(axis=0)
                if languages and total[-1]:
                    best = int(total[:-1].argmax())
                    yield languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())
                else:
                    yield UNDETERMINED, 0.0

        for batch in batches:
            encoded = batch.cast(pa.binary())
            found = [guessed for at in range(0, len(batch), TEXTS_AT_ONCE) for guessed in some(encoded[at : at + TEXTS_AT_ONCE])]
            names, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    # A filter on a deterministic column would move below it and guess every text twice.
    guessed = documents.withColumn("lang_pred", guess.asNondeterministic()("text"))
    return guessed.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
