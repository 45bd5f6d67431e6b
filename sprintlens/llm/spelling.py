"""Grouping of words that are one letter apart, with an index of variable-length grams.

Grams are taken as short as they are rare: one that many words hold is extended
by a letter, up to ``LONGEST``. Only the frequent grams have to be known for that,
and as each of them holds a fixed share of all places, their number is bounded,
however large the vocabulary is.

An edit changes the grams that overlap its place and no others. So for every place
of a word an edit can have, the bound on its affected grams tells which ones a near
word must share: in particular the gram that ends before the place and the one that
starts behind it. A word is listed under both together. Words on a common list are
candidates, and comparing them letter by letter decides.

Tables with a row per word or more are joined by sorting both sides. Stored words
take little room, and from that Spark would take their lists, which are many times
larger, for small enough to be gathered in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sprintlens.session import materialize

SHORTEST, LONGEST = 2, 6
#: A gram is frequent if it is found at one place in so many, over all words.
RARE = 10_000
#: Listed words are handed on when they have so many letters together, to bound the memory of a task.
LETTERS_AT_ONCE = 1 << 22
LISTED = pa.schema([("word", pa.string()), ("n", pa.int64()), ("grams", pa.string()), ("at", pa.int32()), ("letter", pa.bool_())])
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(documents: DataFrame, letters: int = 6) -> DataFrame:
    """Every run of at least ``letters`` Latin letters in the texts, with its ``doc_id``; A-Z in lower case.

    Null texts have no words; other columns are ignored and repeated rows count again.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{letters},}}"), F.lit(0))
    found = documents.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams that are worth extending: at most ``RARE`` of each length."""
    length = F.length("word")
    sizes = F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1))
    places = words.select("word", F.explode(sizes).alias("size")).select(
        "size", F.explode(F.transform(F.sequence(F.lit(1), length - F.col("size") + 1), lambda at: F.substr("word", at, F.col("size")))).alias("gram")
    )
    total = words.agg(F.sum(length)).first()[0] or 0
    counted = places.groupBy("gram").count()
    return {row.gram for row in counted.where(F.col("count") * RARE > total).select("gram").collect()}


def gram_behind(word: str, at: int, frequent: set[str]) -> str:
    """The gram that starts at a place: the shortest one that is not frequent."""
    size = SHORTEST
    while size < LONGEST and at + size < len(word) and word[at : at + size] in frequent:
        size += 1
    return word[at : at + size]


def gram_before(word: str, at: int, frequent: set[str]) -> str:
    """The gram that ends at a place."""
    size = min(SHORTEST, at)
    while size < min(LONGEST, at) and word[at - size : at] in frequent:
        size += 1
    return word[at - size : at]


def word_lists(word: str, frequent: set[str]) -> Iterator[tuple[str, int, bool]]:
    """Lists of a word: for every place the grams around it and the letters on both sides.

    The last part tells whether the place is a letter, to be replaced or deleted,
    or the gap before one, where a near word has a letter more.
    """
    for at in range(len(word) + 1):
        before = gram_before(word, at, frequent)
        yield f"{before} {gram_behind(word, at, frequent)} {len(word) - at}", at, False
        if at < len(word):
            yield f"{before} {gram_behind(word, at + 1, frequent)} {len(word) - at - 1}", at, True


def listed_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(LISTED)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, LISTED)], schema=LISTED)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, each both ways.

    Takes distinct words with their number of occurrences, ``word, n``; returns ``word, near, near_n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, letters = [], 0
        for batch in batches:
            for word, n in zip(*(column.to_pylist() for column in batch.columns)):
                for entry in word_lists(word, frequent.value):
                    rows.append((word, n, *entry))
                    letters += len(word)
                    if letters > LETTERS_AT_ONCE:
                        yield listed_batch(rows)
                        rows, letters = [], 0
        yield listed_batch(rows)

    listed = words.select("word", "n").mapInArrow(lists, "word string, n long, grams string, at int, letter boolean")
    other = listed.withColumnsRenamed({"word": "near", "n": "near_n", "letter": "near_letter"})
    starts = F.startswith("near", F.substr("word", F.lit(1), F.col("at")))
    ends = F.endswith("near", F.substr("word", F.col("at") + 2))
    found = listed.where("letter").join(other.hint("merge"), ["grams", "at"]).where((F.col("word") != F.col("near")) & starts & ends)
    pairs = found.select("word", "near", "near_n")
    back = found.where("not near_letter").select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(back).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word reached from ``form`` over the forms of forms.

    Every round doubles the steps taken, so the number of rounds is the logarithm of the longest chain.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return forms.join(steps.hint("merge"), "word")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words with the more frequent word they are probably a variant of.

    Takes distinct words and their occurrences, ``word, n``. A word's ``form`` is its
    most frequent near word (ties: first in code-point order) if that occurs at least
    ``times`` as often, else null; ``root`` is where the forms lead to, the word itself
    if it has none. Also returns ``n_near``, the number of near words, and ``form_n``.
    An empty table gives an empty result.
    """
    words = materialize(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.less"))
    fits = F.col("form_n") >= times * F.col("n")
    judged = materialize(
        joined.select(
            "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form_n")).alias("form_n")
        )
    )
    roots = follow_forms(judged.where("form is not null")).select("word", "root")
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """Words of at least ``letters`` letters with ``n``, how often they occur, if that is ``least`` times or more."""
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least)
