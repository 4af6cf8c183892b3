"""Encodes whole texts with a byte-pair vocabulary, fragment by fragment.

Merging only ever builds tokens of the vocabulary. So where two neighbouring bytes occur side
by side in no token, no merge can cross: such places are certain cuts. The words of many texts are laid end to
end, cut wherever two bytes never join, and the fragments are merged on their own by a
fast merging library; strung together, their tokens are those of the texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

# Texts are worked on in portions of so many bytes, and long ones are split.
PORTION_BYTES = 1 << 22
# Characters that need no composing and whose lower case doesn't depend on their neighbours.
PLAIN = regex.compile("[\t\n\r -~¡-įı-ſ]*")
# A blank ends a word, which matters for merging; the other two end a fragment within a word and a text.
WORD, CUT, TEXT = " ", "\n", "\f"
FRAGMENT = f"[^{WORD}{CUT}{TEXT}]+{WORD}?|[{WORD}{CUT}{TEXT}]"


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary: visible Latin-1 ones for themselves, then U+0100 onwards."""
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _pieces(text: bytes) -> Iterator[str]:
    """The text in pieces of some PORTION_BYTES, cut at blanks."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + PORTION_BYTES)
        stop = stop if stop >= 0 else len(text)
        yield text[start:stop].decode("utf-8", "replace")
        start = stop


class FragmentEncoder:
    """Encodes like the tokenizer defined by ``definition``, the text of its JSON file.

    For byte-level tokenizers that drop blanks and mark word ends. Composing, lower-casing and splitting unusual
    characters into words are the tokenizer's own steps.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        characters = _byte_characters()
        self.bytes = str.maketrans({c: chr(b) for c, b in characters.items()})

        def token_bytes(token: str) -> bytes:
            end = WORD.encode() if token.endswith(suffix) else b""
            return bytes(characters[c] for c in token.removesuffix(suffix)) + end

        # Tokens in the order in which they are merged: single bytes, those that end a word, and all others.
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        tokens = dict.fromkeys([*characters, *(c + suffix for c in characters), *merged])
        ranks = {token_bytes(token): rank for rank, token in enumerate(tokens)}
        self.ids = np.array([model["vocab"][token] for token in tokens], dtype="<u4")
        self.merger = tiktoken.Encoding("fragments", pat_str=FRAGMENT, mergeable_ranks=ranks, special_tokens={})
        self.cut, self.text = ranks[CUT.encode()], ranks[TEXT.encode()]

        # Which bytes never follow each other within a token. A character's own bytes are kept together.
        self.apart = np.ones((256, 256), dtype=bool)
        for token in ranks:
            inside = np.frombuffer(token.removesuffix(WORD.encode()), dtype=np.uint8)
            self.apart[inside[:-1], inside[1:]] = False
        self.apart[:, 0x80:0xC0] = False
        for end in map(ord, (WORD, TEXT)):
            self.apart[end, :] = self.apart[:, end] = False

        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.any_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        patterns = [s["pattern"]["Regex"] for s in parts["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.split = regex.compile(patterns[0])
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def _words(self, text: str) -> str:
        """The words of a text, lower-cased and composed, with a blank after each."""
        if PLAIN.fullmatch(text):
            words = self.split.findall(text.lower())
        else:
            normal = self.tokenizer.normalizer.normalize_str(text)
            found = WORD.join([word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
            words = [found.translate(self.bytes).encode("latin-1").decode()] if found else []
        return WORD.join([*words, ""])

    def _merge(self, texts: list[str]) -> list[bytes]:
        """The packed ids of texts given as words."""
        laid = np.frombuffer(TEXT.join([*texts, ""]).encode(), dtype=np.uint8)
        cuts = np.flatnonzero(self.apart[laid[:-1], laid[1:]]) + 1
        found = self.merger.encode_to_numpy(np.insert(laid, cuts, ord(CUT)).tobytes().decode())
        found = found[found != self.cut]
        ends = np.flatnonzero(found == self.text).tolist()
        ids = self.ids[found]
        return [ids[a:b].tobytes() for a, b in zip([0, *(end + 1 for end in ends)], ends)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts, packed as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        size = 0

        def merge() -> None:
            for (i, _), ids in zip(waiting, self._merge([words for _, words in waiting])):
                found[i].append(ids)
            waiting.clear()

        for i, text in enumerate(texts):
            for piece in _pieces(text):
                start = 0
                for special in self.any_special.finditer(piece):
                    waiting.append((i, self._words(piece[start : special.start()])))
                    merge()
                    found[i].append(self.special[special[0]].to_bytes(4, "little"))
                    start = special.end()
                waiting.append((i, self._words(piece[start:])))
                size += len(piece)
                if size >= PORTION_BYTES:
                    merge()
                    size = 0
        merge()
        return [b"".join(ids) for ids in found]

    def decode(self, ids: bytes) -> str:
        """The tokens in order, separated by spaces, as a tokenizer without a decoder of its own writes them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver, for all tasks; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in portions of some PORTION_BYTES of text."""
    sizes = np.array(batch["text"].cast(pa.binary()).fill_null(b"").to_pandas().map(len), dtype=np.int64)
    portion = np.cumsum(sizes) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with token_ids (packed) and decoded, the text that the ids give back.

    Null and empty texts have no tokens and give back an empty text. Repeated rows are encoded each. Columns of
    these names are replaced.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)
    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for rows in _slices(batch):
                ids = encoder.encode(rows["text"].cast(pa.binary()).fill_null(b"").to_pylist())
                texts = [encoder.decode(i) for i in ids]
                columns = [*rows.columns, pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(encoded, schema)
