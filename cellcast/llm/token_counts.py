"""How many tokens a tokenizer makes of every text, without keeping the tokens.

Texts are cut where a byte-level tokenizer surely ends one token and starts another, so counts
add up. A task encodes the pieces that it hasn't met yet in batches of about equal size, and
keeps only their lengths.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEPT_CHARS = 8 << 20


class TokenCounter:
    """Counts tokens of texts, by the model of a byte-level tokenizer (the text of its file)."""

    def __init__(self, model: str, batch_chars: int) -> None:
        spec = json.loads(model)
        special = [t["content"] for t in spec["added_tokens"]]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or any(" " in s for s in special):
            raise ValueError("safe places to cut are only known for byte-level tokenizers without a normalizer")
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.batch_chars = batch_chars
        # A word takes the last space before it. Special strings don't.
        starts = re.escape("".join(sorted(set(punctuation) - {s[:1] for s in special})))
        self.before_word = re.compile(rf" (?=[\w{starts}])")
        # A run of letters is never joined to what follows, unless a special string goes on there.
        inside = regex.escape("".join(sorted(set("".join(special)))), special_only=False)
        self.after_letters = regex.compile(rf"(?<=\p{{L}})(?=[^\p{{L}}{inside}])")
        self.known: dict[str, int] = {}  # tokens of a word with a space before it
        self.kept = 0

    def stretches(self, text: str) -> Iterator[str]:
        """Cut a long text into stretches of ``batch_chars`` or up to the next safe place after."""
        start = 0
        while len(text) - start > self.batch_chars:
            cut = self.after_letters.search(text, start + self.batch_chars)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode(self, pieces: list[str]) -> Iterator[int]:
        batch, held = [], 0
        for piece in pieces:
            batch.append(piece)
            held += len(piece)
            if held >= self.batch_chars:
                yield from map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, held = [], 0
        yield from map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))

    def count(self, stretches: list[str]) -> list[int]:
        """Tokens of each stretch."""
        if self.kept > KEPT_CHARS:
            self.known, self.kept = {}, 0
        heads, rest = [], []
        for text in stretches:
            first, *words = self.before_word.split(text)
            heads.append(first)
            rest.append(words)
        new = [word for word in set().union(*rest) if word not in self.known]
        self.known.update(zip(new, self._encode([f" {word}" for word in new]), strict=True))
        self.kept += sum(map(len, new))
        known = self.known.__getitem__
        return [head + sum(map(known, words)) for head, words in zip(self._encode(heads), rest, strict=True)]


@lru_cache(maxsize=1)
def _counter(model: str, batch_chars: int) -> TokenCounter:
    """One counter for all tasks that a worker process runs, with the words it has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return TokenCounter(model, batch_chars)


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, batch_chars: int = 1 << 18) -> DataFrame:
    """Count the tokens of every whole text.

    ``vocabulary`` is the ``.json`` file of a byte-level tokenizer without a normalizer; by
    default, the 50k one in the folder that TOKENIZER_DIR names. No tokens are added for the
    beginning or end; special strings that a text holds count as one token, as the tokenizer has
    it. A file's own limit on length or padding is ignored. A task encodes about ``batch_chars``
    characters at once.

    Returns one row per input row: the id, ``n_bytes`` (in UTF-8) and ``n_tokens``. Null and empty
    texts have none. Rows with null or equal ids are counted each; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        model = f.read()
    # The size of a vocabulary file is that of the tokenizer, whatever the number of texts.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, batch_chars)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            rows, stretches, held = [], [], 0
            for row, text in enumerate(batch.column(1)):
                for stretch in counter.stretches(text.as_py() or ""):
                    rows.append(row)
                    stretches.append(stretch)
                    held += len(stretch)
                    if held >= batch_chars:
                        np.add.at(counts, rows, counter.count(stretches))
                        rows, stretches, held = [], [], 0
            if rows:
                np.add.at(counts, rows, counter.count(stretches))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts)], names=["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), size.alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
