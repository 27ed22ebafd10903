"""Spans are compared with Python's own search; all numbers, addresses and names are made up for the tests."""

import hashlib
import os
import random
import re

from martkit.llm.personal_data import KINDS, find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in twice) % 10 == 0


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text):
    spans = [
        (m.start(), i, m.end(), kind)
        for i, (kind, form) in enumerate(FORMS.items())
        for m in re.finditer(form, text or "")
        if passes(kind, m[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def assert_base(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = find_personal_data(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        spans = base_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), r
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert set(spans) <= set(r["spans"].split(",")) if spans else True


def test_known_forms_equal_plain_search(spark, documents):
    odd = [
        "a@b.c_d@e.f x@y a.b@c-d.e.f.", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "4111 1111 1111 1111 é🙂 4111-1111-1111-1111",
        "+1 (555) 010-9999, +1 2 +49 30 123456789012345", "9" * 5000, "a" * 50_000, "1 " * 5000, "a.b@" * 3000, "\n+1 555 010 9999\n",
    ]
    chance = random.Random(3)
    odd += ["".join(chance.choice("12.@+- a(é") for _ in range(200)) for _ in range(200)]
    assert_base(documents)
    assert_base(spark.createDataFrame([(i, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, row int"))
    assert find_personal_data(documents.where("false")).count() == 0


def test_known_forms_on_the_tables(spark):
    assert_base(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")))


def test_contexts_lead_to_identifiers_of_unknown_form(spark):
    seeds = [f"Some words. Please call phone: +1 555 010 {n}." for n in range(1000, 1009)]
    unseen = ["Please call phone: 0171/555-0100 today", "Please call phone: 0171/555-0101!"]
    clean = ["The order of 123456 items", "Built in the year 20240101"] + ["in the year we met"] * 20
    # "order of" stands before phone numbers too, but mostly before other words.
    clean += [f"order of +1 555 010 {n}" for n in range(2000, 2006)] + ["order of things"] * 30 + ["order of 7654321"]
    texts = seeds + unseen + clean
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        own = base_spans(text)
        if text in unseen:
            start = text.index("0171")
            own = [f"phone:{start}:{start + len('0171/555-0100')}"]
        assert found[i] == ",".join(own), text


def test_rests_of_words_between_identifiers_are_no_context(spark):
    # Made-up log lines: ", from" follows an address without a blank, so it is no pair of words of any text.
    texts = [f"10.0.0.{n}, from 10.0.1.{n}" for n in range(8)] + [f"{'x' * 300} from 10.0.2.{n}" for n in range(8)]
    assert_base(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
