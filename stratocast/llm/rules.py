"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the
measurements and one bit per failed rule, so a policy - a versioned set of
rules - is a bit mask, and changing a policy or asking what a rule alone
rejects needs no second look at the texts.

Nulls: a null text has no words and no lines.  Empty texts fail the length
rule.  Repeated rows are judged one by one; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import once, word_array

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

# Rule names and the condition under which a document fails them, over the measurements of ``measure``.
# The place in this list is the rule's bit, so new rules go to the end.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("capitals", "100 * n_capitals > 40 * word_chars"),
    ("doubled_words", "100 * n_doubled_words > 30 * n_words"),
    ("long_words", "word_chars > 30 * n_words"),
]

BASE = ("few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)


POLICIES = {
    p.version: p
    for p in (
        Policy("base", BASE),
        Policy("2", (*BASE, "many_symbols", "repeated_lines", "capitals", "doubled_words", "long_words")),
    )
}
CURRENT = "2"


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur twice or more in the text."""
    for span in (1, 2, 4):
        # Hashes of windows of 2, 4, then 8 words, each made of two of the size before.
        df = once(df, joined=F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + span)))).drop("hashes")
        df = df.withColumnRenamed("joined", "hashes")
    last = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    df = once(df, windows=F.slice("hashes", F.lit(1), last)).drop("hashes")
    df = once(
        df,
        ranked=F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: x["h"].eqNullSafe(F.get("ranked", k)["h"])
    places = F.sort_array(
        F.transform(F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
    )
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(
        places,
        start,
        lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("total")),
        lambda acc: acc["total"],
    )
    return once(df, n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ranked")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document as a struct) and its measurements."""
    whole = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.struct("*").alias("row"), whole.alias("body"))
    df = once(
        df,
        words=word_array(F.col("body")),
        lines=F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        n_symbols=F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, "")),
        n_capitals=F.length("body") - F.length(F.regexp_replace("body", r"\p{Lu}{3,}", "")),
    )
    df = once(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.concat_ws("", "words")).cast("long"),
        n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        hashes=F.transform("words", lambda w: F.xxhash64(w)),
    ).drop("body", "words", "lines")
    df = once(
        df,
        n_doubled_words=F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i + 1))).cast("long"),
    )
    df = _repeat_words(df)
    return df.withColumns({c: F.col(c).cast("long") for c in ("n_symbols", "n_capitals")})


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, the measurements and ``failures``, with a bit for each rule the document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return once(measure(docs, text), failures=failures.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")) != 0


def ablations(entries: DataFrame, policies: list[Policy]) -> DataFrame:
    """For each policy and rule: documents that fail it, and those that it alone rejects.

    ``entries`` needs only ``failures``.  Documents are first counted per
    failure pattern, of which there are at most two to the number of rules.
    """
    patterns = entries.groupBy("failures").agg(F.count("*").alias("n"))
    cases = F.array(
        *[
            F.struct(
                F.lit(p.version).alias("version"),
                F.lit(name).alias("rule"),
                F.lit(1 << i).cast("long").alias("bit"),
                F.lit(p.mask).cast("long").alias("mask"),
            )
            for p in policies
            for i, (name, _) in enumerate(RULES)
            if name in p.rules
        ]
    )
    hit = F.col("failures").bitwiseAND(F.col("mask"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        patterns.select("failures", "n", F.inline(cases))
        .groupBy("version", "rule")
        .agg(
            total(hit.bitwiseAND(F.col("bit")) != 0).alias("failed"),
            total(hit == F.col("bit")).alias("rejected_alone"),
        )
    )


def quality_rules(docs: DataFrame, version: str = CURRENT) -> DataFrame:
    """One row per document: measurements, failure bits and the policy's verdict ``kept``."""
    base, policy = POLICIES["base"], POLICIES[version]
    return ledger(docs.select("doc_id", "text")).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails(base).alias("base_failed"),
        (~fails(base) & ~fails(policy)).alias("kept"),
        "n_lines",
        "n_capitals",
        "n_doubled_words",
        "failures",
    )


def keep_good(docs: DataFrame, version: str = CURRENT) -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    base, policy = POLICIES["base"], POLICIES[version]
    return ledger(docs).where(~fails(base) & ~fails(policy)).select("row.*")
