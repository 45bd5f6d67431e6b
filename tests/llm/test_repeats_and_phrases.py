"""Repeated byte strings, collocations and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sprintlens.llm import byte_windows, phrases, spelling

WORDS = "the of and river stone light über élan casa 42 x".split()


def passage(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) + str(source.randrange(50)) for _ in range(words))


#: Null, empty and very long texts, copies, overlaps, periods, a repeated row and rows without a doc_id.
TEXTS = [
    (1, None), (2, ""), (3, "short"), (4, passage(1, 300)), (5, passage(1, 300)), (6, "new start " + passage(1, 290)),
    (7, passage(2, 100) + passage(3, 150)), (8, passage(3, 150)[5:] + "|" + passage(2, 100)), (9, "é" * 300), (10, "ab" * 250 + "!"),
    (10, "ab" * 250 + "!"), (11, passage(4, 40_000)), (12, passage(4, 40_000)[99_000:99_500]), (None, passage(5, 200)), (None, passage(5, 80)),
    (13, passage(6, 120) + passage(6, 120)), (14, "a" * 399), (15, "a" * 400), (16, "b" * 401),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def clashing(df):
    """Extra columns with the names that the operators use themselves."""
    names = ("shard", "digest", "several", "part", "count", "word", "n", "near", "kept")
    return df.select("*", *(F.lit("other").alias(name) for name in names))


def without_repeats(texts: list[bytes], depth: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(text[at : at + depth] for text in texts for at in range(len(text) - depth + 1))
    results = []
    for text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - depth + 1):
            if seen[text[at : at + depth]] > 1:
                gone[at : at + depth] = b"\1" * depth
        spans = len(re.findall(b"\1+", gone))
        results.append((len(text), sum(gone), spans, bytes(byte for byte, flag in zip(text, gone) if not flag)))
    return results


@pytest.mark.parametrize("shard_bytes", [1 << 24, 1 << 14])
def test_repeated_bytes_equal_counted_strings(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(byte_windows, "SHARD_BYTES", shard_bytes)
    table = clashing(spark.createDataFrame(TEXTS, "doc_id long, text string"))
    got = [(doc_id, *numbers, bytes(kept)) for doc_id, *numbers, kept in byte_windows.remove_repeated_bytes(table).collect()]
    expected = without_repeats([(text or "").encode() for _, text in TEXTS], byte_windows.DEPTH)
    assert sorted(got, key=str) == sorted(((doc_id, *result) for (doc_id, _), result in zip(TEXTS, expected)), key=str)
    assert byte_windows.remove_repeated_bytes(table.where("false")).count() == 0


def mined(texts, least: int, best: int):
    """Every rule spelled out over plain counters."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            longer = [f for other, f in count.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:]) and f >= least]
            if len(phrase) == 1 or a < least or any(100 * f >= 50 * a for f in longer):
                continue
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result, key=str)


@pytest.mark.parametrize("words_at_once", [1 << 20, 50])
def test_collocations_equal_plain_counts(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 2000)
    source = random.Random(3)
    texts = [(None, None), ("en", ""), ("en", "Same same SAME. same\tsame;same\x0bsame  same"), ("fr", " . , ")]
    for lang in ("en", "fr", None):
        texts += [(lang, "".join(source.choice(["New York", "red", "É", "old", "big", "a"]) + source.choice([" ", " ", "  ", ", ", "\n"]) for _ in range(90))) for _ in range(8)]
    table = clashing(spark.createDataFrame(texts, "lang string, text string"))
    assert rows_of(phrases.collocations(table, least=3, best=40)) == mined(texts, 3, 40)
    assert phrases.collocations(table.where("false")).count() == 0


def test_summaries_keep_every_frequent_phrase():
    """However the summaries arrive, a count above the mass by capacity stays above zero."""
    import pyarrow as pa

    source = random.Random(5)
    occurrences = [source.choice("abc") if source.random() < 0.3 else str(source.randrange(3000)) for _ in range(20_000)]
    parts = [Counter(occurrences[at : at + 500]) for at in range(0, len(occurrences), 500)]
    tables = [pa.table({"phrase": pa.array([phrase.encode() for phrase in part], pa.binary()), "count": list(part.values())}) for part in parts]
    capacity = len(occurrences) // 1000 + 1
    kept = phrases.merged(iter(tables), phrases.misra_gries(capacity), capacity)
    frequent = {phrase.encode() for phrase, count in Counter(occurrences).items() if count >= 1000}
    assert frequent <= set(kept["phrase"].to_pylist()) and len(kept) <= capacity


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    short, long = sorted((left, right), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def variants(counts: dict[str, int], times: int):
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if one_edit_apart(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("rare", [10_000, 20])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, rare):
    """With few frequent grams the lists are long, with many they are short; the pairs are the same."""
    monkeypatch.setattr(spelling, "RARE", rare)
    source = random.Random(7)
    counts = {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 200, "ananan": 7, "nanana": 7, "ãàèéêë": 6, "ãàèéêëÿ": 30, "a" * 3000: 9, "a" * 2999 + "b": 50}
    for _ in range(150):
        word = "".join(source.choice(["on", "ti", "re", "e", "é", "s"]) for _ in range(source.randrange(4, 7)))
        for _ in range(4):
            at = source.randrange(len(word) + 1)
            word = word[:at] + source.choice(["", "s", "t"]) + word[at + source.randrange(2) :]
            if len(word) >= 6:
                counts[word] = 5 * source.choice([1, 1, 2, 6, 30, 200])
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows_of(spelling.spelling_variants(table)) == variants(counts, 5)
    assert spelling.spelling_variants(table.where("false")).count() == 0
