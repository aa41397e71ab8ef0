"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

The vocabulary file is a ``tokenizers`` JSON whose words end in a suffix: text
is NFC-normalised and lower-cased, white space is dropped, and every run of
letters, digit or run of other signs is merged on its own.  A word's parts are
held in one short list beside the ranks of neighbouring pairs; each step scans
for the lowest rank, joins that pair and refreshes the ranks left and right of
it.  Words recur, so each worker keeps the identifiers of the chunks between
white space that it has met, up to a fixed number of entries.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import map_slices
from loadsurge.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
_UNMERGED = 1 << 30  # rank of a pair that no rule joins
_SHORT = 200  # parts up to which scanning a list beats a heap
_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # white space for str.split, not for the vocabulary


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def chunks_of(text: str) -> list[str]:
    """The pieces of ``text`` between white space, as the vocabulary's own pattern defines it."""
    if _SEPARATORS.search(text):
        return [c for c in _SPACE.split(text) if c]
    return text.split()


class WordBpe:
    """Encoder and decoder for one vocabulary; ``spec`` is the text of its JSON file."""

    def __init__(self, spec: str, entries: int = 450_000):
        loaded = json.loads(spec)
        model = loaded["model"]
        self.suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        self.ranks: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocabulary[left], vocabulary[right]] = rank
            self.joined.append(vocabulary[left + right])
        signs = byte_signs()
        self.inner = [vocabulary[s] for s in signs]
        self.last = [vocabulary[s + self.suffix] for s in signs]
        self.words = regex.compile(loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.entries = entries
        self.met_words: dict[str, bytes] = {}
        self.met = _Met(self)

    def word(self, word: str) -> list[int]:
        """Identifiers of one run of letters, digit or run of signs, already lower-cased."""
        data = word.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        if len(parts) > _SHORT:
            return self._long_word(parts)
        rank, joined = self.ranks.get, self.joined
        ranks = [rank(pair, _UNMERGED) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _UNMERGED:
                break
            i = ranks.index(lowest)
            parts[i] = joined[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), _UNMERGED)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), _UNMERGED)
        return parts

    def _long_word(self, parts: list[int]) -> list[int]:
        """The same merges, lowest rank first and leftmost among equals, for words of any length."""
        n = len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [(r, i) for i in range(n - 1) if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j < 0 or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = self.joined[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (r := self.ranks.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(queue, (r, left))
        return [p for p in parts if p >= 0]

    def chunk(self, chunk: str) -> bytes:
        """Identifiers of a piece without white space, as 32-bit integers."""
        out = []
        for part in self.cut.split(chunk) if self.cut and "<" in chunk else [chunk]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            if part.isascii():
                lowered = part.lower()
            else:  # sign by sign: str.lower on a whole word has a rule for its last letter
                lowered = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            for word in [lowered] if lowered.isalpha() else self.words.findall(lowered):
                if (known := self.met_words.get(word)) is None:
                    if len(self.met_words) >= self.entries:
                        self.met_words.clear()
                    known = np.array(self.word(word), "<i4").tobytes()
                    if len(word) <= _SHORT:
                        self.met_words[word] = known
                out.append(known)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.met.__getitem__, chunks_of(text))), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The tokens' own spellings with one space between them, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


class _Met(dict):
    """Chunks met so far and their identifiers; emptied when full."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe

    def __missing__(self, chunk: str) -> bytes:
        found = self.bpe.chunk(chunk)
        if len(chunk) <= _SHORT:
            if len(self) >= self.bpe.entries:
                self.clear()
            self[chunk] = found
        return found


_LOADED: dict[int, WordBpe] = {}


def loaded(spec) -> WordBpe:
    """This worker's encoder for the broadcast vocabulary ``spec``, built once and kept between tasks."""
    key = hash(spec.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(spec.value)
    return _LOADED[key]


def broadcast_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file, whose size does not depend on the corpus, for all workers."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the identifiers of the whole of ``text``; a null text counts as empty."""
    spec = broadcast_vocabulary(df.sparkSession, path)
    kept = df.drop(ids)
    at = kept.columns.index(text)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = loaded(spec)
        found = [bpe.encode(t or "") for t in batch.column(at).to_pylist()]
        offsets = np.cumsum([0, *map(len, found)], dtype="int32")
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, ids])

    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids)).schema
    return map_slices(kept, text, run, schema)


def decode(df: DataFrame, path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the text that the identifiers in ``ids`` stand for; null stays null."""
    spec = broadcast_vocabulary(df.sparkSession, path)
    kept = df.drop(decoded)
    at = kept.columns.index(ids)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = loaded(spec)
        texts = [None if row is None else bpe.decode(row) for row in batch.column(at).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded])

    schema = kept.select("*", F.lit(None).cast("string").alias(decoded)).schema
    return map_slices(kept, ids, run, schema, budget=1 << 20)


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every document's token count with digests of its identifiers and of the text decoded from them.

    Encoding a corpus again, or with another program, must give the same
    digests.  A null text has no tokens and the digests of an empty string.
    """
    path = path or vocabulary_path()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = encode(documents, path).select("doc_id", "ids")
    return decode(ids, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
