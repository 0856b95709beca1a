"""Token counts against the tokenizer applied to each whole text. The texts are invented."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from cellcast.llm.token_counts import count_tokens

PARTS = ["word", "Éléphant", " ", "  ", "\n", "\n\n ", "'s", "it's", "12", "a1b", ".", "...", "語", "語。", "é", " ", "\x85", "<|endoftext|>", "t<|", "|>", "😀", "\t"]


@pytest.mark.parametrize("length", [1, 7, 1 << 18])
def test_equals_the_tokenizer_on_whole_texts(spark, length):
    rng = random.Random(length)
    texts = [None, "", "<|endoftext|>", *("".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(300))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    found = sorted(tuple(r) for r in count_tokens(docs, batch_chars=length).collect())
    assert found == [(k, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id bigint, text string")
    assert sorted(map(str, count_tokens(docs).collect())) == sorted(map(str, [*count_tokens(docs.where("doc_id = 1")).collect(), *count_tokens(docs.where("doc_id is null")).collect()]))
    assert count_tokens(docs.limit(0)).collect() == []
