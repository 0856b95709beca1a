"""Spans of personal data and secrets against the plain patterns, over odd and long texts.

All addresses, numbers and keys here are made up for the test.
"""

from __future__ import annotations

import os
import random
import re
import string

from cellcast.llm.private_data import sanitise, span_names
from cellcast.llm.secrets import find_secrets, scan_secrets

PRIVATE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b", "É a.b@c.d_e@f.g x@y.z@q.r", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (499) 555-6503 and +123", "+4 4111111111111111", "9" * 5000, "a" * 5000 + "@b.c", "1 " * 3000,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_known_formats_equal_the_plain_patterns(spark):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    found = {r[0]: r[1] for r in sanitise(df).select("doc_id", span_names("spans")).collect()}
    for k, text in enumerate(TEXTS):
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PRIVATE.items()) for m in re.finditer(p, text or "") if right(kind, m[0]))
        assert found[k] == ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)


def test_terms_that_give_a_value_away(spark):
    texts = [f"filler{k} Zorbulon writes from me@example.com today" for k in range(4)] + [f"today filler{k} writes from" for k in range(60)] + ["zorbulon again"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.clean_text for r in sanitise(df).collect()}
    assert clean[0] == "filler0 [term] writes from [email] today"
    assert clean[64] == "[term] again" and clean[10] == texts[10]


def test_names_that_are_part_of_the_value(spark):
    texts = [f"filler{k} John Smith, john.smith@example.org today" for k in range(4)] + [f"today filler{k} writes" for k in range(60)] + ["ask Smith"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.clean_text for r in sanitise(df).collect()}
    assert clean[0] == "filler0 [term] [term], [email] today"
    assert clean[64] == "ask [term]" and clean[10] == texts[10]


def test_short_names_far_from_the_value(spark):
    body = "today we write about many things " * 20
    texts = [f"Li\n{body}filler{k} me@example.com" for k in range(4)] + [f"{body}for example filler{k}" for k in range(60)] + ["ask Li", "Libra"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.clean_text for r in sanitise(df).collect()}
    assert clean[0] == f"[term]\n{body}filler0 [email]"
    assert clean[64] == "ask [term]" and clean[65] == "Libra" and clean[10] == texts[10]


def test_copies_of_a_text_are_no_evidence(spark):
    texts = ["ordinary matters reach me@example.com"] * 10 + [f"today filler{k} writes" for k in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.clean_text for r in sanitise(df).where("doc_id < 10").collect()} == {"ordinary matters reach [email]"}


def test_a_long_address_list(spark):
    people = " ".join(f"name{k}@example.com" for k in range(2000))
    texts = [f"Zorbulon filler{k} {people}" for k in range(4)] + [f"today filler{k} writes" for k in range(80)] + ["zorbulon"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = {r.doc_id: r.clean_text for r in sanitise(df).collect()}
    assert clean[0] == f"[term] filler0 {' '.join(['[email]'] * 2000)}" and clean[84] == "[term]"


def test_secrets(spark):
    key = "q7Zk2XvB9pLr4TtWm8NcYd3s"
    texts = [None, "", f'API_KEY = "{key}" É', "token=abc password: aaaaaaaa", "AKIA" + "Q1" * 6 + " AKIASHORT", "f" * 31 + " " + "0f" * 16, f"see {key}.", "3f2b8c1e-9a4d-4e6f-8b7a-1c2d3e4f5a6b", "unbelievablyinternationalisation2"]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, n_hex int")
    spans = [r.spans for r in scan_secrets(df).orderBy("doc_id").collect()]
    assert spans == ["", "", "assign:0:35", "assign:10:28", "access:0:16", "hex:32:64", "random:4:28", "", ""]


def test_keys_joined_to_readable_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    rng = random.Random(3)
    name = "3f2b8c1e-9a4d-4e6f-8b7a-1c2d3e4f5a6b"
    for before, after in (("com/projects/production/downloads/", ""), ("customer-database-connection-", "-backup"), ("0f" * 16 + "/", ""), (f"downloads/{name}/", "")):
        for _ in range(200):
            key = "A1" + "".join(rng.choices(string.ascii_letters + string.digits, k=22))
            spans = [(a, b) for a, kind, b in find_secrets(before + key + after, ranks) if kind == 3]
            assert any(a <= len(before) and len(before) + len(key) <= b for a, b in spans)
    assert find_secrets("com/projects/production/downloads/" * 4 + name, ranks) == []
    assert find_secrets("com/projects/production/downloads/version2/customer-database-connection", ranks) == []
