"""Quality rules with a bitmask ledger.

``rule_ledger`` measures each document once and evaluates every rule once.  It
stores the measurements and one ``failures`` integer with a bit per failed
rule.  Policies are masks over those bits, so applying another version of a
policy, or asking what a rule costs on its own, reads the ledger and never the
texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.llm.tables import SPACE, WORD

SYMBOLS = "#*$%&|<>"

# Rules in bit order: name and condition under which a document fails.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "10 * n_dup_lines > 5 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
    ("exclamations", "5 * n_exclamations > n_words"),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}

# Versions of the policy: a document is kept if it fails none of the named rules.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: tuple(BIT),
}


def policy_mask(version: int) -> int:
    return sum(BIT[name] for name in POLICIES[version])


def _removed(text: Column, characters: str) -> Column:
    """How many of the text's characters match the character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))


def measure(docs: DataFrame) -> DataFrame:
    """``document`` and the measurements the rules use.  A null text is empty.

    ``n_repeat_words`` counts the words inside a three-word window that occurs
    twice or more in the text, the first occurrence included.  Windows are
    compared by 64-bit hash.  ``n_dup_lines`` counts lines that hold a word
    and equal an earlier line; ``n_lines`` counts all lines that hold a word.
    """
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "document", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD))).alias("lines"),
        (F.length(text) - _removed(text, SPACE)).cast("long").alias("word_chars"),
        _removed(text, "[#*$%&|<>]").cast("long").alias("n_symbols"),
        _removed(text, r"\p{Lu}").cast("long").alias("n_capitals"),
        _removed(text, "!").cast("long").alias("n_exclamations"))
    measured = ["document", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                "n_capitals", "n_exclamations", F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    word = F.col("words")
    windows = F.transform(F.slice(word, 1, F.greatest(F.size(word) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
    rows = rows.select(*measured, windows.alias("windows"))
    names = [c for c in rows.columns if c != "windows"]
    # Only texts in which a window repeats need their windows sorted.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    rows = rows.select(*names, ordered.alias("ordered"))
    seen = F.col("ordered")
    repeated = F.filter(F.transform(seen, lambda s, i: F.when(
        (F.get(seen, i - 1)["hash"] == s["hash"]) | (F.get(seen, i + 1)["hash"] == s["hash"]), s["at"])),
        lambda at: at.isNotNull())
    rows = rows.select(*names, repeated.alias("at"))
    covered = F.array_union(F.array_union("at", F.transform("at", lambda a: a + 1)),
                            F.transform("at", lambda a: a + 2))
    return rows.select(*names, F.when(F.col("at").isNull(), 0).otherwise(F.size(covered))
                       .cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failures``, one bit per failed rule, for each input row.

    An empty text fails ``few_words`` only.
    """
    failures = F.lit(0)
    for name, fails in RULES:
        failures = failures.bitwiseOR(F.when(F.expr(fails), BIT[name]).otherwise(0))
    return measure(docs).withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Add ``kept``: whether the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents failing it, and documents that
    only this rule removes, so that dropping it would bring them back."""
    mask = policy_mask(version)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(BIT[n]).alias("bit"))
                      for n in POLICIES[version]))
    return (counts.select("failed", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0))
                 .alias("n_failing"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0))
                 .alias("n_only_this_rule")))
