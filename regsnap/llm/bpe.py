"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

For tokenizers that split texts into words, lower-case them, drop white space
and mark the end of a word in its last token.  Two neighbouring symbols that
stand beside each other in no token of the vocabulary can't be merged across,
so a word is cut there and the fragments are encoded on their own; most of
them are already known from other words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from regsnap.llm.text_columns import with_text_column
from regsnap.sources.tables import read_table

_CACHED = 400_000             # strings whose tokens each task remembers
_KIND = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
#: Python splits at these, but they are no white space in Unicode.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """A visible character for every byte: itself where it is one, else the next free one above 255."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class _Remembered(dict):
    """Results by key; it starts anew when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= _CACHED:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class WordBpe:
    """A vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        told = json.loads(definition)
        model = told["model"]
        splits = [s["pattern"]["Regex"] for s in told["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or len(splits) != 1 or told["decoder"]:
            raise ValueError("not a byte-pair vocabulary with word ends")
        self.definition, self.end = definition, model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        bare = [t.removesuffix(self.end) for t in self.vocabulary]
        self.joined = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max(chain(self.vocabulary.values(), self.special.values())) + 1
        strings = [""] * size
        for token, i in chain(self.vocabulary.items(), self.special.items()):
            strings[i] = token
        self.tokens = pa.array(strings, pa.string())
        self.word = regex.compile(splits[0])
        self.symbols = byte_symbols()
        self.fragments, self.chunks = _Remembered(self._merge), _Remembered(self._encode_chunk)

    def __reduce__(self):
        return WordBpe, (self.definition,)

    def _merge(self, fragment: tuple[str, bool]) -> tuple[int, ...]:
        """Tokens of a fragment; the flag tells that it ends a word."""
        text, last = fragment
        parts = list(text)
        if last:
            parts[-1] += self.end
        rank, never = self.rank.get, len(self.rank)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i, lowest = ranks.index(best), never
            while lowest > best:                # the places of one pair in turn, unless an earlier one arises
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i < len(ranks):
                    ranks[i] = lowest = rank((parts[i], parts[i + 1]), never)
                if i:
                    ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
                    lowest = min(lowest, ranks[i - 1])
                try:
                    i = ranks.index(best, i)
                except ValueError:
                    break
        return tuple(self.vocabulary[p] for p in parts if p in self.vocabulary)

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Tokens of a text without white space or special tokens."""
        out: list[int] = []
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        for word in self.word.findall(chunk.lower()):
            plain = word.isascii() and word.isprintable()          # its bytes are their own symbols
            symbols = word if plain else "".join([self.symbols[b] for b in word.encode("utf-8", "replace")])
            if self.joined.issuperset(map(add, symbols, symbols[1:])):
                out += self.fragments[symbols, True]
                continue
            start = 0
            for i in range(1, len(symbols)):
                if symbols[i - 1:i + 1] not in self.joined:
                    out += self.fragments[symbols[start:i], False]
                    start = i
            out += self.fragments[symbols[start:], True]
        return tuple(out)

    def _encode_plain(self, text: str) -> list[tuple[int, ...]]:
        chunks = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return [self.chunks[c] for c in chunks]

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if self.at_special and self.at_special.search(text):
            pieces = self.at_special.split(text)
            parts = [[(self.special[p],)] if i % 2 else self._encode_plain(p) for i, p in enumerate(pieces)]
            found = list(chain.from_iterable(parts))
        else:
            found = self._encode_plain(text)
        return np.fromiter(chain.from_iterable(found), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: their tokens with a space between any two."""
        tokens = self.tokens.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens), " ")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = [self.encode(t) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
        return pa.StructArray.from_arrays([lists, self.decode(lists)], names=["ids", "decoded"])


def read_vocabulary(path: str) -> WordBpe:
    """The vocabulary in a tokenizer file that the calling process can read."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode(docs: DataFrame, vocabulary: WordBpe, *, text: str = "text", into: str = "tokens",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``into``: the ``ids`` of the text's tokens and the
    text ``decoded`` from them.

    Special tokens are found where the text has their strings.  Null, empty and
    blank texts have no tokens and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_text_column(docs, text, into, _KIND, lambda: shared.value.round_trip, keep)


def document_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Length and digests of each document's tokens and of the text decoded from them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = encode(docs, read_vocabulary(vocabulary_path or default_vocabulary()), keep=["doc_id"])
    ids = F.array_join(F.col("tokens.ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
