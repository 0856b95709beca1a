"""Secret scan: known key formats, and random strings by their token efficiency."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
# How the public rank files split text before merging byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_RANDOM = 20
_DENSE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
_PART = re.compile(r"[A-Za-z0-9]+")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
# Digests from MD5 to SHA-512, and UUIDs: random by nature, but names of things, not keys.
_KNOWN = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    """The tokenizer of a rank file; each Python worker builds it once."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _is_mixed(word: str) -> bool:
    return bool(_DIGIT.search(word) and _LETTER.search(word))


def _random_stretches(parts: list[tuple[int, int, float]]) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches of (start, end, gain) parts whose gains add up highest.

    Every part with a gain above 0 is in one of them.
    """
    first = 0
    while first < len(parts):
        total = best = 0.0
        last = first
        for k in range(first, len(parts)):
            total += parts[k][2]
            if total <= 0:
                break
            if total > best:
                best, last = total, k
        if best > 0:
            yield parts[first][0], parts[last][1]
        first = last + 1


def _random_within(run: str, excess: Callable[[str], float]) -> Iterator[tuple[int, int]]:
    """Random strings that signs such as / and - join to readable words.

    A key can hold such signs itself, so neighbouring parts count together where they are
    random as a whole. The signs do not count: each is a token of its own in any text.
    """
    for rest in _DENSE.finditer(_KNOWN.sub(_blank, run)):
        parts = []
        for m in _PART.finditer(run, *rest.span()):
            gain = excess(m[0])
            # A part that is just random enough by itself must count as random.
            parts.append((m.start(), m.end(), 1e-9 if gain == 0 and len(m[0]) >= MIN_RANDOM else gain))
        for start, end in _random_stretches(parts):
            if end - start >= MIN_RANDOM and _is_mixed(run[start:end]):
                yield start, end


def _blank(m: re.Match) -> str:
    return " " * len(m[0])


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with spaces in place of the spans."""
    out, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join([*out, text[at:]])


def find_secrets(text: str, ranks: bytes, max_chars_per_token: float = 2.0) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each secret in a text, in code points, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    unknown = _without(text, [(start, end) for start, _, end in found])

    def excess(word: str) -> float:
        """How many characters more the tokens of a random string could have; below 0 for words."""
        return max_chars_per_token * len(_encoding(ranks).encode_ordinary(word)) - len(word)

    for m in _DENSE.finditer(text):
        if not _is_mixed(m[0]) or _KNOWN.fullmatch(m[0]):
            continue
        rest = unknown[m.start() : m.end()]
        if rest == m[0] and excess(rest) >= 0:
            found.append((m.start(), 3, m.end()))
        else:
            found += [(m.start() + a, 3, m.start() + b) for a, b in _random_within(rest, excess)]
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, max_chars_per_token: float = 2.0) -> DataFrame:
    """Find secrets in every text.

    Three formats count by themselves: ``assign``, a value of 8 or more characters given to a
    name such as password or token; ``access``, a cloud access key; ``hex``, 32 or more hex
    digits. ``random`` is any other dense string of 20 or more characters, with letters and
    digits, that the vocabulary can only cut into tokens of ``max_chars_per_token`` characters
    on average: words and names have long tokens, random strings don't. Where / _ - = or + join
    one to readable words, as in a path, the random part is reported. Digests and UUIDs are
    left out of it. ``vocabulary`` is a tiktoken rank file; by default, the 50k byte-level one
    in the folder that TOKENIZER_DIR names.

    Returns one row per input row: the id, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``base_sha256`` (of the spans of the three formats) and ``spans``, each
    ``kind:start:end`` with commas between them. Null and empty texts have none.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                found = find_secrets(text.as_py() or "", ranks.value, max_chars_per_token)
                for k, count in enumerate(counts):
                    count.append(sum(kind == k for _, kind, _ in found))
                named = [(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in found]
                digests.append(sha256(",".join(x for kind, x in named if kind < 3).encode()).hexdigest())
                spans.append(",".join(x for _, x in named))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.record_batch(columns, names=names)

    names = ["id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", base_sha256 string, spans string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
