"""Tables of personal data and secrets found in documents. All people, numbers and credentials are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sprintlens.llm import personal_data, secret_scan

MAIL, CARD, PHONE, HEX = "jo@mail.example.com", "4111 1111 1111 1111", "+1 (555) 010-4567", "0123456789abcdef" * 2


def table_of(spark, texts):
    """The texts with null and repeated doc_ids and columns named like those of the results."""
    ids = [None, 1, 1, *range(2, len(texts) - 1)]
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    return rows.select("*", *(F.lit("other").alias(name) for name in ("spans", "base_sha256", "n_email", "n_hex", "kind")))


def found(df, counts):
    return sorted(((row.doc_id, *(row[name] for name in counts), row.base_sha256, row.spans) for row in df.collect()), key=repr)


def expected(df, spans):
    """Rows from the (kind, start, end) listed for each text, base kinds first among equal starts."""
    return sorted(((row.doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), every) for row, (counts, base, every) in zip(df.collect(), spans)), key=repr)


def test_personal_data_of_every_row(spark):
    texts = [None, "", "é " + MAIL + " 10.0.0.1", CARD + "; " + PHONE, "x" * 200_000 + " " + MAIL, "999.1.1.1 and a@b"]
    docs = table_of(spark, texts)
    long = f"email:200001:{200001 + len(MAIL)}"
    spans = [
        ((0, 0, 0, 0), "", ""), ((0, 0, 0, 0), "", ""), ((1, 1, 0, 0), "email:2:21,ip:22:30", "email:2:21,ip:22:30"),
        ((0, 0, 1, 1), "card:0:19,phone:21:38", "card:0:19,phone:21:38"), ((1, 0, 0, 0), long, long), ((0, 0, 0, 0), "", ""),
    ]
    counts = ("n_email", "n_ip", "n_card", "n_phone")
    assert found(personal_data.find_personal_data(docs), counts) == expected(docs, spans)
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_secrets_of_every_row(spark):
    texts = [None, "", "é token=" + HEX, "AKIA" + "B7" * 6, "x" * 200_000 + " " + HEX, "token=short"]
    docs = table_of(spark, texts)
    both, key, long = "assign:2:40,hex:8:40", "access:0:16", f"hex:200001:{200001 + len(HEX)}"
    spans = [((0, 0, 0), "", ""), ((0, 0, 0), "", ""), ((1, 0, 1), both, both), ((0, 1, 0), key, key), ((0, 0, 1), long, long), ((0, 0, 0), "", "")]
    assert found(secret_scan.find_secrets(docs), ("n_assign", "n_access", "n_hex")) == expected(docs, spans)
    assert secret_scan.find_secrets(docs.where("false")).count() == 0
