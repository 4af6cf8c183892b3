"""Finds passwords, keys and other secrets in texts.

Three patterns find secrets by their form: values assigned to a telling name, access keys by
their prefix, and long runs of hexadecimal digits. Secrets of no known form look random,
and random strings are what a tokenizer is worst at: prose and names in code take one token for
several characters, random strings one for every one or two. So a long string without blanks that
gets few characters from each token is reported as well, unless it is a digest of a usual
length, a UUID, a number or an address, which are random by design but open no door.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's own tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_LENGTH = 6
# Both patterns take whole runs, so a shorter run is no match from any of its characters on.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.@:-]{20,}")
MIN_DISTINCT = 8
CHARACTERS_PER_TOKEN = 2.0
KNOWN = re.compile(
    r"""
      (?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})       # digests
    | (?:(?:md5|sha1|sha224|sha256|sha384|sha512)[:=-][0-9a-z+/=]+)                             # digests with their name
    | [0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}                              # UUIDs
    | [0-9+/_=~.@:-]+                                                                           # numbers, dates, addresses
    | [^@]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+\.?                                                      # mail addresses
    | [a-z]+://.*                                                                               # links
    """,
    re.VERBOSE | re.IGNORECASE,
)


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def _looks_random(word: str, tokenizer: tiktoken.Encoding) -> bool:
    if KNOWN.fullmatch(word) or len(set(word)) < MIN_DISTINCT or not re.search("[0-9]", word) or not re.search("[A-Za-z]", word):
        return False
    return len(word) < CHARACTERS_PER_TOKEN * len(tokenizer.encode_ordinary(word))


def secret_spans(text: str, tokenizer: tiktoken.Encoding) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, end exclusive, in no particular order.

    Within one kind, spans don't overlap. ``random`` is reported only outside all others.
    """
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    yield from found
    for m in CANDIDATE.finditer(text):
        if all(m.end() <= start or end <= m.start() for _, start, end in found) and _looks_random(m[0], tokenizer):
            yield "random", *m.span()


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary's rank file on the driver, for all tasks; its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def find_secrets(text: str, ranks: Broadcast) -> Column:
    """Column of the secrets in whole texts: an array of (start, place of kind in KINDS, end), sorted; none for null."""

    @F.pandas_udf("array<struct<start: int, kind: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(ranks.value)
        found = ([(s, KINDS.index(k), e) for k, s, e in secret_spans(t or "", tokenizer)] for t in texts)
        return pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in sorted(f)] for f in found], dtype=object)

    return spans(F.col(text))


def scan_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) by start, then as listed in KINDS.

    ``ranks_path`` names a tiktoken vocabulary. Null and empty texts hold none. Repeated rows are scanned
    each. A column ``secrets`` is replaced.
    """
    found = find_secrets("text", share_ranks(docs.sparkSession, ranks_path))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        found, lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return docs.withColumn("secrets", named)
