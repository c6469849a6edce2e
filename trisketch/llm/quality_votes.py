"""Decide which texts to keep by weighing rules instead of requiring all of them.

Each rule votes for good, for bad, or abstains. How far a vote can be trusted is estimated without
labels by expectation maximisation over the counts of vote patterns, and a text's quality is the
posterior probability given its votes. Everything runs as DataFrame expressions; only the counts
of patterns, at most 3 to the number of rules, come to the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.texts import WORD, read_documents
from trisketch.session import materialize

#: Name, measure, and where it votes bad and good: below or above these values.
RULES = {
    "length": ("n_words", "< 50", ">= 100"),
    "symbols": ("try_divide(n_symbols, n_words)", "> 0.1", "< 0.02"),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", "> 0.3", "= 0"),
    "repeated_phrases": ("try_divide(n_repeat_words, n_words)", "> 0.2", "< 0.05"),
    "word_length": ("try_divide(word_chars, n_words)", "not between 3 and 10", "between 4 and 8"),
}


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and counts over the whole text: n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines, n_repeat_words.

    Null texts count as empty. A word in a run of three words that occurs more than once in the
    text is a repeated word.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda n: F.struct(
            F.xxhash64(F.get("words", n), F.get("words", n + 1), F.get("words", n + 2)).alias("run"), n.alias("at"))))
        .otherwise(F.array()).alias("runs"))
    ordered = counted.withColumn("runs", F.sort_array("runs"))
    same = lambda x, n: F.get("runs", n)["run"].eqNullSafe(x["run"])
    again = ordered.withColumn("at", F.sort_array(F.transform(
        F.filter("runs", lambda x, n: same(x, n - 1) | same(x, n + 1)), lambda x: x["at"]))).drop("runs")
    # A repeated run covers three words, or as many as there are up to the next repeated run.
    covered = F.aggregate(F.transform("at", lambda x, n: F.least(F.lit(3), F.coalesce(F.get("at", n + 1) - x, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return again.withColumn("n_repeat_words", covered).drop("at")


def vote(measure: str, bad: str, good: str) -> Column:
    """-1 for bad, 1 for good, 0 for no opinion (also where the measure is undefined)."""
    return F.expr(f"case when {measure} {bad} then -1 when {measure} {good} then 1 else 0 end")


def learn_trust(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Log odds of a good text: the prior, and for each rule what its bad and its good vote add.

    ``patterns`` counts the texts with each combination of votes. It starts from the view that a
    text is bad in proportion to the rules that say so; counts are smoothed, so rules that never
    vote, and empty input, are well defined.
    """
    rules = len(next(iter(patterns), ()))
    good = {p: 0.99 - 0.98 * min(1, 2 * p.count(-1) / max(1, rules - p.count(0))) for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        share = (sum(n * good[p] for p, n in patterns.items()) + 1) / (total + 2)
        prior, trust = log(share / (1 - share)), []
        for r in range(rules):
            # says[c][v]: texts of class c (0 bad, 1 good) for which the rule votes v (0 bad, 1 good).
            says = [[0.5 + sum(n * (good[p] if c else 1 - good[p]) for p, n in patterns.items() if p[r] == v) for v in (-1, 1)] for c in (0, 1)]
            rate = [[x / sum(row) for x in row] for row in says]
            trust.append((log(rate[1][0] / rate[0][0]), log(rate[1][1] / rate[0][1])))
        odds = lambda p: prior + sum(trust[r][v > 0] for r, v in enumerate(p) if v)
        good = {p: 1 / (1 + exp(-max(-500, min(500, odds(p))))) for p in patterns}
    return (prior, trust) if patterns else (0.0, [])


def score_quality(measured: DataFrame, rules: dict[str, tuple[str, str, str]] = RULES) -> DataFrame:
    """``measured`` with ``quality``, the probability from 0 to 1 that the text is good."""
    votes = {f"vote_{name}": vote(*rule) for name, rule in rules.items()}
    patterns = measured.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect()
    prior, trust = learn_trust({tuple(row[:-1]): row[-1] for row in patterns})
    odds = F.lit(prior)
    for column, (bad, good) in zip(votes.values(), trust, strict=False):
        odds += F.when(column < 0, bad).when(column > 0, good).otherwise(0.0)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def quality_report(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Per document: its counts, whether it fails outright, its quality, and whether it is kept."""
    scored = score_quality(materialize(text_measures(read_documents(spark, folder)), "text_measures"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= least))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"))
