"""Likelihood of texts under a hidden Markov language model.

Words are counted over the whole training corpus.  Those that make up at least
one in ``2**20`` tokens, a million words at most, are symbols of their own and are
held by every worker; all rarer words share one symbol, and their own counts are
joined in when texts are scored.  Latent states start from a small sample and are
then re-estimated by Baum-Welch on all training texts: each task returns its
expected counts over whole texts, Spark adds them up, and the next pass uses the new
model.  The
scaled forward recursion over a text gives its exact likelihood.

Words are known by 62-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import by_step, map_slices, slices
from loadsurge.operators.ordering import stable
from loadsurge.sources.tables import read_table

STATES = 8
SHARE = 1 << 20  # a word with one in SHARE tokens or more has its own symbol
LEAST = 3  # occurrences of such a word; rarer ones show what unseen words are like
_BIT = 1 << 62


class _Numbers(dict):
    """Symbol of each frequent word and hash (at least ``2**62``) of each other one; emptied when full."""

    def __init__(self, frequent: dict[int, int] | None = None):
        self.frequent = frequent or {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        number = xxhash.xxh3_64_intdigest(word) >> 2 | _BIT
        number = self.frequent.get(number, number)
        if len(word) < 100:
            self[word] = number
        return number


_KEPT: dict[int, _Numbers] = {}


def _numbers(key: int, frequent: dict[int, int] | None = None) -> _Numbers:
    """This worker's word numbers for the model ``key``, kept between tasks."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = _Numbers(frequent)
    return _KEPT[key]


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


@dataclass
class Model:
    """Symbols are the frequent words in order of ``frequent``, then the end of a text, then any rarer word."""

    frequent: np.ndarray  # hashes
    counts: np.ndarray  # of the frequent words and the end
    tokens: int
    distinct: int
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states

    @property
    def end(self) -> int:
        return len(self.frequent)

    @property
    def rare_mass(self) -> float:
        """Denominator of a rare word's share among rare words, one unseen word included."""
        return self.tokens - float(self.counts.sum()) + self.distinct - int(np.count_nonzero(self.counts)) + 1

    def numbering(self) -> tuple[int, dict[int, int]]:
        return hash((self.tokens, self.distinct, len(self.frequent))), {int(h): i for i, h in enumerate(self.frequent)}


def symbols(parts: list[np.ndarray], end: int) -> np.ndarray:
    """Symbols of texts one after another, each closed by the end."""
    joined = np.concatenate([x for p in parts for x in (p, np.array([end], "int64"))])
    return np.where(joined > end, end + 1, joined)


def likelihoods(model: Model, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each sequence's likelihood, by the scaled forward recursion."""
    order, starts, going = by_step(lengths)
    total, ahead = np.zeros(len(lengths)), None
    for t, n in enumerate(going):
        ahead = np.broadcast_to(model.start, (n, len(model.start))) if t == 0 else ahead[:n] @ model.moves
        ahead = ahead * model.emits[ids[starts[:n] + t]]
        scale = ahead.sum(1, keepdims=True)
        ahead = ahead / scale
        total[:n] += np.log(scale[:, 0])
    found = np.empty(len(lengths))
    found[order] = total
    return found


def expected(model: Model, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of each state, by forward-backward."""
    _, starts, going = by_step(lengths)
    steps = np.append(0, np.cumsum(going))
    at = np.concatenate([starts[:n] + t for t, n in enumerate(going)])
    seen = ids[at]
    emits = model.emits[seen]
    ahead = np.empty_like(emits)
    for t, n in enumerate(going):
        now = model.start * emits[:n] if t == 0 else (ahead[steps[t - 1] : steps[t - 1] + n] @ model.moves) * emits[steps[t] : steps[t] + n]
        ahead[steps[t] : steps[t] + n] = now / now.sum(1, keepdims=True)
    moves = np.zeros_like(model.moves, "float64")
    back = np.ones((going[0], len(model.start)), "float32")
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        here = slice(steps[t], steps[t] + n)
        if t + 1 < len(going):
            m = going[t + 1]  # sequences that go on; the others end here
            later = back[:m] * emits[steps[t + 1] : steps[t + 1] + m]
            before = ahead[steps[t] : steps[t] + m]
            step = later @ model.moves.T
            later /= (before * step).sum(1, keepdims=True)
            moves += (before.T @ later) * model.moves
            back = np.ones((n, len(model.start)), "float32")
            back[:m] = step / step.max(1, keepdims=True)
        else:
            back = back[:n]
        both = ahead[here] * back
        ahead[here] = both / both.sum(1, keepdims=True)  # the forward messages of this step are no longer needed
    counts = np.stack([np.bincount(seen, ahead[:, k], len(model.emits)) for k in range(len(model.start))], 1)
    return ahead[: going[0]].sum(0, dtype="float64"), moves, counts


def updated(model: Model, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The next model from expected counts, each state smoothed by 50 tokens of the overall mix."""
    share = np.append(model.counts, max(1.0, model.tokens - model.counts.sum())) + 1e-3
    share = share / share.sum()
    mixed = emits + 50 * share[:, None]
    return Model(
        model.frequent, model.counts, model.tokens, model.distinct,
        ((start + 1) / (start + 1).sum()).astype("float32"),
        ((moves + 1) / (moves + 1).sum(1, keepdims=True)).astype("float32"), (mixed / mixed.sum(0)).astype("float32"))


def first_model(frequent: np.ndarray, counts: np.ndarray, tokens: int, distinct: int, sample: list[str], rounds: int = 25) -> Model:
    """States that a bounded sample of texts suggests, from a random start with states that tend to last."""
    random = np.random.default_rng(7)
    model = Model(frequent, counts, tokens, distinct, np.full(STATES, 1 / STATES), np.zeros((STATES, STATES)), np.zeros((1, 1)))
    noise = random.gamma(1.0, size=(len(counts) + 1, STATES)) * np.append(counts, 1)[:, None]
    model = updated(model, np.ones(STATES), 5 * np.ones((STATES, STATES)) + 200 * np.eye(STATES), noise)
    number = _Numbers(model.numbering()[1])
    parts = [np.fromiter(map(number.__getitem__, words(t)), "int64") for t in sample]
    if parts:
        ids, lengths = symbols(parts, model.end), np.array([len(p) + 1 for p in parts])
        for _ in range(rounds):
            model = updated(model, *expected(model, ids, lengths))
    return model


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (its hash) and ``c``, its number of occurrences in all rows."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        number = _numbers(0)
        found = [np.fromiter(map(number.__getitem__, words(t)), "int64") for t in batch.column(0).to_pylist()]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(found), return_counts=True)], ["word", "c"])

    parts = map_slices(texts.select(text), text, run, "word long, c long", budget=16 << 20)
    return parts.groupBy("word").agg(F.sum("c").alias("c"))


def re_estimate(texts: DataFrame, model: Model, text: str = "text") -> Model:
    """One round of Baum-Welch over every row of ``texts``."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = sent.value
        number, totals = _numbers(*model.numbering()), None
        for batch in slices(batches, text, 8 << 20):
            parts = [np.fromiter(map(number.__getitem__, words(t)), "int64") for t in batch.column(0).to_pylist()]
            found = expected(model, symbols(parts, model.end), np.array([len(p) + 1 for p in parts]))
            totals = found if totals is None else tuple(a + b for a, b in zip(totals, found))
        if totals is not None:  # moves and starts follow the emissions under negative numbers
            seen = np.flatnonzero(totals[2].any(1))
            rows = np.concatenate([totals[2][seen], totals[1], totals[0][None]])
            names = np.concatenate([seen, -1 - np.arange(STATES + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, rows.T.copy())], ["symbol", *_columns()])

    parts = texts.select(text).mapInArrow(run, "symbol long, " + ", ".join(f"{c} double" for c in _columns()))
    # at most one row a symbol, and their number is bounded
    rows = parts.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in _columns()]).toPandas().sort_values("symbol")
    found = np.zeros((len(model.emits) + STATES + 1, STATES))
    found[rows["symbol"]] = rows[_columns()]
    size = len(model.emits)
    return updated(model, found[-1 - STATES], found[: -1 - STATES : -1], found[:size])


def _columns() -> list[str]:
    return [f"s{k}" for k in range(STATES)]


def train(texts: DataFrame, passes: int = 2, sample: int = 1000, text: str = "text") -> tuple[Model, DataFrame]:
    """The model of all rows and the table of word counts.

    ``sample`` texts of up to 20,000 characters give the states their start; counts
    and the ``passes`` of Baum-Welch after that use every row.
    """
    counts = stable(count_words(texts, text))
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    tokens, distinct = total[0] + ends, total[1] + (ends > 0)
    frequent = counts.filter((F.col("c") >= LEAST) & (F.col("c") * SHARE >= tokens)).toPandas().sort_values(["c", "word"], ascending=False)
    start = texts.filter(F.length(text) <= 20_000).orderBy(F.xxhash64(text), text).limit(sample).toPandas()[text].tolist()
    model = first_model(frequent["word"].to_numpy("int64"), np.append(frequent["c"].to_numpy("float64"), ends), tokens, distinct, start)
    for _ in range(passes if ends else 0):
        model = re_estimate(texts, model, text)
    return model, counts


def score(df: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every row; the text is dropped.

    ``base_score`` is the text's log10 probability by add-one word counts,
    ``score`` that of the hidden Markov model.  Null texts count as empty: one
    token, the end.  Columns of these names in ``df`` are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in df.columns if c not in (text, *added)]
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = sent.value
        number = _numbers(*model.numbering())
        logs = np.append(np.log10(model.counts + 1), 0.0)
        parts = [np.fromiter(map(number.__getitem__, words(t)), "int64") for t in batch.column(batch.num_columns - 1).to_pylist()]
        lengths = np.array([len(p) + 1 for p in parts])
        ids = symbols(parts, model.end)
        starts = np.cumsum(lengths) - lengths
        rare = [p[p >= _BIT] for p in parts]
        known = np.add.reduceat((ids < model.end + (model.counts[-1] > 0)).astype("int64"), starts)
        offsets = np.cumsum([0, *map(len, rare)], dtype="int32")
        columns = [pa.array(lengths), pa.array(known), pa.array(np.add.reduceat(logs[ids], starts)),
                   pa.array(likelihoods(model, ids, lengths) / math.log(10)),
                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare)))]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "_tokens", "_known", "_logs", "_forward", "_rare"])

    rows = df.select(*kept, F.monotonically_increasing_id().alias("_row"), text)
    schema = rows.drop(text).selectExpr(
        "*", "0L _tokens", "0L _known", "0D _logs", "0D _forward", "cast(null as array<long>) _rare").schema
    scored = stable(map_slices(rows, text, run, schema, budget=16 << 20))
    # no word here has more than one in SHARE tokens, so no key of this join is hot
    each = scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word")
    rare = each.groupBy("_row").agg(F.count("*").alias("_found"), F.sum(F.log10(F.col("c") + 1)).alias("_more"))
    more = F.coalesce("_more", F.lit(0.0))
    floor = math.log10(model.tokens + model.distinct + 1)
    return scored.join(rare, "_row", "left").select(
        *kept, F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + more - F.col("_tokens") * floor).alias("base_score"),
        (F.col("_forward") + more - F.size("_rare") * math.log10(model.rare_mass)).alias("score"))


def held_out(key: str = "doc_id") -> Column:
    """The seventh of all documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by word counts and by the hidden Markov model."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = train(documents.filter(~held_out()).select("text"))
    return score(documents.select("doc_id", held_out().alias("held_out"), "text"), model, counts)
