"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit, beside the measurements it
looked at.  A policy is a versioned set of rules: applying one, changing one, or asking
what a single rule costs needs only bit operations on the ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.storage import table

SPACES = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
#: Consecutive words that count as repeated when they occur again; four pairs.
WINDOW = 8

#: Rule names by bit, with what fails a document of measurements ``m``.
RULES: dict[str, Callable] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}
#: Rules that reject, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _count(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(characters)).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once and not for each use."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: Column, size: int) -> Column:
    """Words in windows whose name occurs twice or more; ``windows`` holds one name per start."""

    def again(placed: Column) -> Column:
        def same(one: Column, i: Column) -> Column:
            return F.coalesce(F.get(placed, i)["name"] == one["name"], F.lit(False))
        return F.transform(F.filter(placed, lambda one, i: same(one, i - 1) | same(one, i + 1)), lambda one: one["at"])

    placed = F.array_sort(F.transform(windows, lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last"))
    return F.aggregate(F.array_sort(_let(placed, again)), start,
                       lambda seen, at: F.struct((seen["words"] + F.least(F.lit(size), at - seen["last"])).alias("words"),
                                                 at.alias("last")),
                       lambda seen: seen["words"].cast("long"))


def _windows(words: Column) -> Column:
    """A name for each run of ``WINDOW`` words, from the names of pairs."""

    def of_pairs(pairs: Column) -> Column:
        return F.transform(pairs, lambda p, i: F.xxhash64(p, F.get(pairs, i + 2), F.get(pairs, i + 4), F.get(pairs, i + 6)))

    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.slice(_let(pairs, of_pairs), F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _measures(text: Column) -> Column:
    """All ``MEASURES`` of a text as one value."""
    words = F.filter(F.split(text, f"{SPACES}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"(?s)[^{SPACES[1:]}"))
    repeats = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("words"), _let(_windows(w), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), _repeated_words(windows, WINDOW)).otherwise(F.lit(0))).alias("repeated")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).alias("different")))
    return _let(F.struct(repeats.alias("words"), line_counts.alias("lines")), lambda found: F.struct(
        found["words"]["words"].alias("n_words"), (F.length(text) - _count(text, SPACES)).alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"), found["lines"]["all"].alias("n_lines"),
        (found["lines"]["all"] - found["lines"]["different"]).alias("n_dup_lines"), found["words"]["repeated"].alias("n_repeat_words")))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements ``MEASURES`` and ``failures``, one bit per rule of ``RULES``.

    Words are runs of characters outside ASCII white space.  A null text counts as empty:
    every measurement is zero and ``few_words`` fails.  All rows and other columns stay;
    columns named like a measurement are replaced.

    Everything is one expression that computes each part once, so a filter on the result can
    move down to the scan without measuring a text again for each rule.
    """
    def failures(m: Column) -> Column:
        bits = [F.when(fails(m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
        return F.struct(*[m[name].alias(name) for name in MEASURES], reduce(Column.bitwiseOR, bits).cast("long").alias("failures"))

    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in {*MEASURES, "failures"}]
    measured = _let(_measures(F.coalesce(docs[f"`{text_col}`"], F.lit(""))), failures)
    return docs.select(*kept, measured.alias("measured text")).select(*kept, "`measured text`.*")


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: ``(rule, failing, only)``, documents that fail it and that fail nothing else.

    Documents are first counted per distinct bit pattern, so the table that the rules are
    compared on has at most two to the number of rules rows.
    """
    enforced = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    patterns = ledger.groupBy(enforced.alias("bits")).agg(F.count("*").alias("documents"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    each = patterns.select("bits", "documents", F.inline(rules))
    has = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.coalesce(F.sum(F.when(has, F.col("documents"))), F.lit(0)).alias("failing"),
                                    F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents"))), F.lit(0)).alias("only"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every document."""
    ledger = rule_ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
