"""Text operators against brute-force versions on small rows. All texts, people and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from array import array
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sprintlens.llm import bpe, exact_dedup, jobs, language_id, packing, passages, personal_data, secret_scan, shards, simhash_dedup
from sprintlens.llm.components import connected_components
from sprintlens.session import materialize

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "the of and river stone light über élan casa 42 x".split()


def passage(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) + str(source.randrange(50)) for _ in range(words))


#: Null, empty, blank and very long texts, copies, near copies, a repeated row and a repeated doc_id.
ROWS = [
    (1, None), (2, ""), (3, " \t\n"), (4, passage(1, 300)), (5, passage(1, 300)), (6, passage(1, 300) + " end"),
    (7, passage(2, 60) + " " + passage(3, 80)), (8, passage(4, 50) + "\n" + passage(2, 60)), (9, "one"), (9, "one"), (9, "two"),
    (10, passage(5, 30_000)), (11, passage(6, 40) + " " + passage(6, 40)), (12, "é" * 5000), (13, "İ ΣΑΣ don't <|endoftext|> ,."),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Extra columns have the names that the operators use themselves."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    clashing = ("shard", "digest", "size", "score", "fingerprint", "component_id", "kept", "text_hash", "label", "row")
    return rows.select("*", *(F.lit("other").alias(name) for name in clashing))


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def test_near_duplicates_equal_all_pairs(documents, empty):
    marks = [simhash_dedup.simhash((text or "").encode(), 4) & (1 << 64) - 1 for _, text in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, left in enumerate(marks):
            for j, right in enumerate(marks):
                if (left ^ right).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {}
    for (doc_id, _), own in zip(ROWS, group):
        smallest[own] = min(doc_id, smallest.get(own, doc_id))
    got = simhash_dedup.near_duplicates(documents)
    assert rows_of(got.select("doc_id", "component_id")) == sorted((doc_id, smallest[own]) for (doc_id, _), own in zip(ROWS, group))
    kept = simhash_dedup.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(smallest)
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_links_within_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TREE_LIMIT", 5)
    source = random.Random(1)
    values = {source.getrandbits(63) for _ in range(30)}
    values |= {value ^ 1 << source.randrange(63) ^ 1 << source.randrange(63) for value in list(values) for _ in range(5)}
    distinct = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    labels = dict(rows_of(connected_components(simhash_dedup.fingerprint_links(distinct, 4))))
    near = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}
    assert near and all(labels[a] == labels[b] for a, b in near)


def test_exact_duplicates(documents, empty):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    expected = sorted((doc_id, max(groups[text or ""]), len(groups[text or ""])) for doc_id, text in ROWS)
    for digest in (exact_dedup.sha256, lambda text: F.length(F.coalesce(text, F.lit(""))).cast("string")):  # the second collides
        got = exact_dedup.exact_duplicates(documents, digest)
        assert rows_of(got.select("doc_id", "keep_id", "group_size")) == expected
        assert got.where("kept").count() == len(groups)
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_rows_without_doc_id_stay_or_yield(spark):
    """Of copies the row with a doc_id stays; a text without any doc_id keeps one row."""
    same, other = passage(7, 50), passage(8, 50)
    rows = spark.createDataFrame([(None, same), (5, same), (None, other), (None, other), (None, None)], "doc_id long, text string")
    for kept in (exact_dedup.drop_exact_duplicates(rows), simhash_dedup.keep_one_of_each_group(rows)):
        assert Counter(map(tuple, kept.collect())) == Counter([(5, same), (None, other), (None, None)])


def test_repeated_passages_equal_window_counts(documents, empty):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in ROWS]
    seen = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    expected = []
    for (doc_id, _), words in zip(ROWS, split):
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    assert rows_of(passages.remove_repeated_passages(documents)) == sorted(expected)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_encoding_equals_library(documents, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = sorted((doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc_id, text in ROWS)
    encoded = bpe.encode_texts(documents, VOCABULARY)
    assert sorted((row[0], row[1]) for row in encoded.collect()) == expected
    decoded = sorted((doc_id, tokenizer.decode(ids, skip_special_tokens=False)) for doc_id, ids in expected)
    assert rows_of(bpe.decode_ids(encoded, VOCABULARY)) == decoded

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows_of(bpe.round_trip_digests(documents, VOCABULARY)) == sorted(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))) for doc_id, ids in expected
    )
    assert bpe.round_trip_digests(empty, VOCABULARY).count() == 0


def test_letters_that_normalisation_parts_from_their_accent():
    """Such an accent joins the marks behind the letter in one pre-token."""
    encoder = bpe.FragmentEncoder(VOCABULARY)
    letters = [letter for letter in map(chr, range(0x80, 0x30000)) if letter.isalpha()]
    parted = [letter for letter in letters if not encoder.tokenizer.normalizer.normalize_str(letter).isalpha()]
    assert len(parted) >= 60
    for letter in parted:
        for text in (f"{letter}.", f"a{letter}!? {letter}", f"{letter}a,"):
            ids = [id for part in encoder.encode(text.encode()) for id in part]
            assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_id_once(documents, empty):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    one_task = documents.coalesce(1)
    pieces = packing.pack_documents(one_task, VOCABULARY).collect()
    whole = [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for doc_id, text in ROWS]
    tokens = Counter((doc_id, len(ids)) for doc_id, ids in whole)
    lengths, sequences = Counter(), defaultdict(list)
    for piece in pieces:
        lengths[piece.doc_id, piece.doc_tokens] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert lengths == {key: key[1] * count for key, count in tokens.items()}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    sizes = [sum(length for _, length in own) for own in sequences.values()]
    padding = sum(4096 - size for size in sizes if size & size - 1)
    assert padding <= packing.SLACK * sum(sizes)
    for doc_id, ids in whole:
        if doc_id != 9:  # several rows
            own = sorted((piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id)
            assert [id for _, part in own for id in part] == ids
    assert all(piece.ids_crc32 == crc32(array("I", piece.ids).tobytes()) for piece in pieces)
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_personal_data_equals_plain_expressions():
    source, find = random.Random(2), personal_data.personal_data_finder()
    parts = ["a.b", "@", "x-", "..", "com", "1", "256", ".", "0", "+", "(", "-", " ", "4111111111111111", "+1 (555) 010-4567", "é", "@b.c"]

    def plain(text):
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(part) <= 255 for part in m[0].split(".")):
                yield ("ip", *m.span())
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
                yield ("card", *m.span())
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield ("phone", *m.span())

    for _ in range(5000):
        text = "".join(source.choices(parts, k=source.randrange(14)))
        assert sorted(span for span in find(text) if span[0] in personal_data.BASE_KINDS) == sorted(plain(text)), text
    assert ("bank_account", 5, 27) in find("IBAN GB82WEST12345698765432")
    assert "bank_account" not in [span[0] for span in find("IBAN GB82 WEST 1234 5698 7654 33")]


@pytest.mark.parametrize("before", ["IBAN ", "IBAN: ", "account number ", "Account No.: ", "ACCOUNT NUMBER IS "])
@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", ".", " BIC COBADEFFXXX", " 2024 12", " and more"])
def test_accounts_between_other_words(before, account, after):
    """The accounts are published examples."""
    spans = [span for span in personal_data.personal_data_finder()(before + account + after) if span[0] == "bank_account"]
    assert spans == [("bank_account", len(before), len(before + account))]


def test_masked_personal_data(spark):
    rows = spark.createDataFrame([(None,), ("",), ("mail jo@mail.example.com or +1 (555) 010-4567.",)], "text string")
    masked = [row[0] for row in rows.select(personal_data.without_personal_data(F.col("text"))).collect()]
    assert masked == [None, "", "mail <email> or <phone>."]


def test_secrets_equal_plain_expressions(documents, empty):
    source, find = random.Random(3), secret_scan.secret_finder()
    parts = ["AKIA", "token", "Secret", "=", ": ", "'", '"', "ApI_KeY", "apikey", "deadbeef" * 3, "0123456789abcdef" * 2, "İ", "ſecret", "abcdefgh", "T"]
    assigned = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(5000):
        text = "".join(source.choices(parts, k=source.randrange(12)))
        expected = [("assign", *m.span()) for m in re.finditer(assigned, text) if len(m[1]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(find(text)) == sorted(expected), text
    payload = "A1b2C3d4E5" * 3
    assert ("checked_token", 0, 40) in find(f"ghp_{payload}{secret_scan.checksum(payload)}")
    assert find(f"ghp_{payload}000000") == []
    assert secret_scan.find_secrets(documents).count() == len(ROWS) and secret_scan.find_secrets(empty).count() == 0


def test_language_scores_sum_all_segmentations():
    model = language_id.SegmentedUnigrams(["one"], ["a", "b", "ab", "ba", "aba"])
    model.chances[:, 0] = [0.1, 0.2, 0.3, 0.15, 0.05, 0.2]
    chance = {piece: model.chances[list(model.codes).index(model.code(piece)), 0] for piece in ("a", "b", "ab", "ba", "aba")}

    def total(word):
        return 1.0 if not word else sum(chance.get(word[:k], 0) * total(word[k:]) for k in range(1, len(word) + 1))

    words = ["abab", "b", "Ab-a", "123", "baba"]
    expected = [total("abab"), total("b"), total("aba"), 1.0, total("baba")]
    assert model.scores(words)[:, 0] == pytest.approx([math.log(value) for value in expected])


def test_fitting_counts_pieces_by_their_share_of_segmentations():
    """One round against all segmentations listed one by one."""
    pieces, weights = ["a", "b", "ab", "abba"], {"abba": 3, "ab": 2, "bxa": 1}
    model = language_id.SegmentedUnigrams(["one"], pieces)
    chance = dict(zip(pieces, [0.4, 0.3, 0.2, 0.1]))
    place = {piece: list(model.codes).index(model.code(piece)) for piece in pieces}
    for piece, value in chance.items():
        model.chances[place[piece], 0] = value

    def cuts(word):
        return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in chance or k == 1 for rest in cuts(word[k:])] if word else [[]]

    used = Counter(dict.fromkeys([*pieces, "x"], 0.01))
    for word, weight in weights.items():
        ways = [(math.prod(chance.get(piece, language_id.FLOOR) for piece in way), way) for way in cuts(word)]
        for likely, way in ways:
            for piece in way:
                used[piece] += weight * likely / sum(value for value, _ in ways)
    letters, lengths = language_id.letter_words(list(weights))
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    segments = list(model.segments(letters, starts, lengths[order]))
    got = model.expected(segments, lengths[order], np.array(list(weights.values()), float)[order])[:, 0]
    assert [got[place[piece]] for piece in pieces] == pytest.approx([used[piece] / sum(used.values()) for piece in pieces])


def test_held_out_languages(spark, sf_small, empty):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 0)
    model = language_id.train(rows.where("not held_out"), VOCABULARY)
    right, total = language_id.predict(rows.where("held_out"), model).agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(None,), ("",), ("12 .",)], "text string")
    assert {tuple(row)[1:] for row in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    assert language_id.predict(rows.limit(1), language_id.train(empty.withColumn("lang", F.lit("en")), VOCABULARY)).first().lang_pred == "und"


def test_training_counts_copies_once_and_long_words_whole(spark):
    rows = spark.createDataFrame([("one two",)] * 50 + [("a" * 64 + "b" * 64 + "c",)], "text string").withColumn("lang", F.lit("en"))
    assert language_id.training_words(rows) == {"en": {"one": 1, "two": 1, "a" * 64: 1, "b" * 64: 1, "c": 1}}


def test_filtered_languages_are_guessed_once(documents):
    """A filter on the language and a use of it share one guess per text."""
    model = language_id.train(documents.withColumn("lang", F.lit("en")), VOCABULARY)
    known = language_id.predict(documents, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_shards_are_even_and_keep_groups(spark):
    source = random.Random(4)
    groups = [(group, source.randrange(1, 40)) for group in range(400) for _ in range(source.randrange(1, 20))]
    hot = [(1000, 10)] * 3000  # one group with about a third of all bytes
    rows = [(number, group, size, "other") for number, (group, size) in enumerate(groups + hot)]
    table = spark.createDataFrame(rows, "row_key long, group_key long, size long, note string")
    placed = shards.into_shards(table, 8, tolerance=0.01).collect()
    assert sorted(row.row_key for row in placed) == [row[0] for row in rows]
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in placed:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        homes[row.group_key].add(row.shard)
    assert max(sizes.values()) <= 1.05 * sum(sizes.values()) / 8 and min(sizes.values()) >= 0.95 * sum(sizes.values()) / 8
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for group, own in homes.items() if group != 1000)
    assert shards.into_shards(table.where("false"), 8).count() == 0


def test_shards_hold_whole_documents(spark, sf_small, monkeypatch):
    """The rows written in the order of their shards hold every column, and the checksums are of their texts."""
    written = []
    monkeypatch.setattr(shards, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    placed = jobs.document_shards(spark, sf_small)
    stored = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert set(stored.columns) <= set(written[-1].columns)
    expected = sorted((row.doc_id, crc32((row.text or "").encode())) for row in stored.collect())
    assert rows_of(placed.select("doc_id", "text_crc32")) == expected
