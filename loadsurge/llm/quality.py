"""Quality rules whose outcomes are kept, so that policies can change without reading texts again.

Every text is measured once.  Each rule sets one bit of ``failed_bits`` where it
fails, and the measurements stay beside it.  A policy is a named set of rules:
applying one, comparing versions, or asking what a single rule costs are bit
operations on that ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.lookups import let
from loadsurge.sources.tables import read_table

_SPACE = "[\\x20\\x09-\\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """One rule: the condition under which a measured text fails it."""

    name: str
    fails: Callable[[], Column]


#: The order gives each rule its bit; new rules go to the end so that old ledgers stay readable.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_phrases", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
)
#: Versioned policies: the rules that a document must pass to be kept.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "word_length"),
}


def mask(names: tuple[str, ...] | list[str], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    Windows are compared by 64-bit hashes.  To bring equal ones together without
    leaving the row, the low bits of each hash are replaced by its position and
    the numbers sorted; equal high bits then stand side by side.
    """

    def count(hashes: Column) -> Column:
        low = F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long") - 1
        return let(low, lambda low: windows(hashes, low))

    def windows(hashes: Column, low: Column) -> Column:
        high = F.bitwise_not(low)
        window = lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
        placed = F.transform(hashes, lambda h, i: window(h, i).bitwiseAND(high).bitwiseOR(i.cast("long")))
        placed = F.sort_array(F.slice(placed, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))
        return let(placed, lambda placed: covered(placed, low, high))

    def covered(placed: Column, low: Column, high: Column) -> Column:
        same = lambda p, other: p.bitwiseXOR(F.get(placed, other)).bitwiseAND(high) == 0
        twice = F.filter(placed, lambda p, i: same(p, i - 1) | same(p, i + 1))
        starts = F.sort_array(F.transform(twice, lambda p: p.bitwiseAND(low)))
        return let(starts, lambda starts: F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of the whole text; a null text has no words and no lines."""
    known = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(known, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(known, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    by_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
    ))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(known, f"[^{_SYMBOLS}]+", "")).cast("long")
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    measured = df.drop(*names).withColumns({"_words": by_words, "_lines": by_lines, "n_symbols": symbols})
    return measured.select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def ledger(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measurements and ``failed_bits`` of every row; all other columns stay."""
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(df, text).withColumn("failed_bits", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` costs: rows failing it, rows failing nothing else, rows kept without it.

    Rows are first counted per pattern of bits, so the work after that is bounded
    by the number of patterns.
    """
    chosen = mask(POLICIES[policy])
    counts = entries.groupBy(F.col("failed_bits").bitwiseAND(F.lit(chosen)).alias("bits")).count()
    bits = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).cast("long").alias("bit")) for n in POLICIES[policy]])
    each = counts.select("bits", "count", F.inline(bits))
    hit, rest = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(hit).alias("failed"), total(hit & rest).alias("failed_alone"), total(rest).alias("kept_without"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the current policy keeps it."""
    entries = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_bits")
