"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sprintlens.llm.jobs import vocabulary_path

SENTENCES = [
    "the river runs past the old mill and under the bridge near the town",
    "a new library opens on monday with rooms for reading and quiet work",
    "farmers sold apples pears and honey at the market before the rain came",
    "the committee will vote on the budget after a long debate this week",
]


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 .", None), (3, None, None), (4, "\u6771\u4eac", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def expected_texts():
    """What the stages leave of the rows below."""
    masked = "write to <email> about the boat that is for sale in the harbour"
    return sorted([*SENTENCES, masked, "x"])


def made_up_rows():
    """Null, empty and letterless texts, exact copies, copies with other spaces, personal data, null and repeated doc_ids."""
    private = "write to jo@mail.example.com about the boat that is for sale in the harbour"
    texts = [None, "", "12 . 34", *SENTENCES, *SENTENCES, "  ".join(SENTENCES[0].split(" ")), private, "x"]
    ids = [*range(len(texts) - 2), None, 3]
    return [(doc_id, text, "en" if number % 2 else None) for number, (doc_id, text) in enumerate(zip(ids, texts))]


@pytest.mark.parametrize("extra", [(), ("n_chars", "row", "digest", "fingerprint", "ids", "start", "kept")])
def test_whole_pipeline(spark, tmp_path, extra):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string")
    rows = rows.select("*", *(F.lit(7).alias(name) for name in extra))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(vocabulary_path())
    documents = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        documents[piece.doc_id, piece.doc_tokens].append((piece.start, piece.ids))
    found = sorted(tuple(id for _, ids in sorted(pieces) for id in ids) for pieces in documents.values())
    assert found == sorted((*tokenizer.encode(text, add_special_tokens=False).ids, 2) for text in expected_texts())


def test_pipeline_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
