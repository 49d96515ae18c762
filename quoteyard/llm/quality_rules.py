"""Learned quality rules: an ordered list of threshold rules found by sequential covering.

Every text is measured with built-in Spark functions. The measures of all
labelled texts are cut into levels at quantiles and counted by Spark; that
table of counts, bounded by the number of levels and not by the number of
texts, is all the learner sees. It grows conjunctions of thresholds that single
out rejected texts, prunes each on held-back counts, and removes what a rule
covers before it looks for the next. The list becomes one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.session import shared_dir

SYMBOL = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# What the rules look at; each is a share between 0 and 1 or a mean, so that
# long and short texts are measured alike.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "twin_share": "n_twin_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
}
# Thresholds per feature: at most (LEVELS + 1) ** len(FEATURES) counts reach the learner.
LEVELS = 5

# SQL: the hash of the window of three words that starts at place i.
_WINDOW = "xxhash64(get(_hashes, i), get(_hashes, i + 1), get(_hashes, i + 2))"


def measure(documents: DataFrame) -> DataFrame:
    """Counts for every document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and what else the features need.

    A null text counts as empty. Windows of three words are compared by 64-bit
    hash, sorted within the row, so nothing is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # One kind of space lets split() search for a character instead of a pattern.
    spaced = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    read = documents.select("doc_id", text.alias("_text"), spaced.alias("_spaced")).select(
        "doc_id",
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[!?]")).cast("long").alias("n_marks"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.filter(F.split("_spaced", " "), lambda w: w != "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    hashed = read.select(
        "doc_id",
        "n_symbols",
        "n_marks",
        "n_upper",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Sorting plain numbers, part of a window's hash followed by its place, leaves
    # few windows that may be repeated; those are compared by their whole hash.
    # The two places too near the end for a window hash to values of their own.
    packed = hashed.withColumn(
        "_packed", F.expr(f"sort_array(transform(_hashes, (h, i) -> shiftright(shiftleft({_WINDOW}, 32), 1) | i))")
    )
    maybe = packed.withColumn(
        "_maybe",
        F.expr("filter(_packed, (p, k) -> p - get(_packed, k - 1) < 2147483648 or get(_packed, k + 1) - p < 2147483648)"),
    )
    places = "transform(_maybe, p -> cast(p & 2147483647 as int))"
    windows = maybe.withColumn("_windows", F.expr(f"sort_array(transform({places}, i -> struct({_WINDOW} as h, i)))"))
    repeated = windows.withColumn(
        "_starts",
        F.expr(
            "sort_array(transform(filter(_windows, (w, k) -> "
            "w.h <=> get(_windows, k - 1).h or w.h <=> get(_windows, k + 1).h), w -> w.i))"
        ),
    )
    # Windows overlap: each adds the words up to the next one's start, three at most.
    covered = F.expr(
        "aggregate(_starts, named_struct('last', -3, 'sum', 0L), (a, s) -> named_struct('last', s, 'sum', a.sum + least(3, s - a.last)), a -> a.sum)"
    )
    twins = F.expr("size(filter(_hashes, (h, i) -> h <=> get(_hashes, i - 1)))").cast("long")
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_marks", "n_upper", "n_lines"]
    return repeated.select(*kept, covered.alias("n_repeat_words"), twins.alias("n_twin_words"))


@dataclass(frozen=True)
class Condition:
    """One threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = list[Condition]


def _thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Quantiles of each feature's positive values among rejected texts."""
    shares = [(i + 0.02) / LEVELS for i in range(LEVELS)]
    rejected = labelled.where("label = 0")
    quantiles = rejected.agg(*[F.percentile_approx(F.expr(f"nullif({e}, 0)"), shares, 1000).alias(f) for f, e in FEATURES.items()]).first()
    # Half of the smallest positive value parts "none" from "some".
    return {f: sorted({0.5 * v if i == 0 else float(v) for i, v in enumerate(quantiles[f] or [])}) for f in FEATURES}


def _level(feature: str, cuts: list[float]) -> Column:
    """How many of a feature's thresholds a text is above."""
    value = F.expr(FEATURES[feature])
    return sum(((value > F.lit(c)).cast("int") for c in cuts), F.lit(0))


def _precision(counts: tuple[int, int]) -> float:
    return (counts[0] + 1) / (counts[0] + counts[1] + 2)


def learn_rules(measures: DataFrame, labels: DataFrame, precision: float = 0.9, support: int = 5, most_rules: int = 20) -> list[Rule]:
    """An ordered list of rules, each of which rejects a text.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 to be rejected; null
    teaches nothing). A rule is kept if, on counts it was not grown from, it is
    right in at least ``precision`` of the texts it covers. Without rejected
    texts the list is empty.
    """
    labelled = measures.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    cuts = _thresholds(labelled)
    levels = [_level(f, cuts[f]).alias(f) for f in FEATURES]
    part = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back")
    counted = labelled.select(*levels, part, (F.col("label") == 0).alias("rejected")).groupBy(*FEATURES, "held_back", "rejected").count()
    cells = [(tuple(r[f] for f in FEATURES), r["held_back"], r["rejected"], r["count"]) for r in counted.collect()]
    names = list(FEATURES)

    def holds(condition: Condition, cell: tuple) -> bool:
        level = cell[0][names.index(condition.feature)]
        return (level > cuts[condition.feature].index(condition.threshold)) == condition.above

    def covered(rule: Rule, among: list) -> list:
        return [c for c in among if all(holds(x, c) for x in rule)]

    def tally(among: list, held_back: bool) -> tuple[int, int]:
        own = [c for c in among if c[1] == held_back]
        return sum(c[3] for c in own if c[2]), sum(c[3] for c in own if not c[2])

    candidates = [Condition(f, above, c) for f in names for c in cuts[f] for above in (True, False)]
    rules: list[Rule] = []
    left = cells
    while len(rules) < most_rules and tally(left, False)[0] >= support:
        rule: Rule = []
        among = left
        while (now := tally(among, False))[1]:
            # A condition's worth: rejected texts kept times the growth in precision.
            best, gain = None, 0.0
            for x in candidates:
                then = tally(covered([x], among), False)
                worth = then[0] * (_precision(then) - _precision(now))
                if worth > gain:
                    best, gain = x, worth
            if best is None:
                break
            rule.append(best)
            among = covered([best], among)
        # Pruning drops last conditions while held-back counts do not object.
        worth_of = {n: _precision(tally(covered(rule[:n], left), True)) for n in range(1, len(rule) + 1)}
        if not worth_of:
            break
        rule = rule[: max(worth_of, key=lambda n: (round(worth_of[n], 3), -n))]
        found = covered(rule, left)
        if tally(found, False)[0] < support or min(_precision(tally(found, False)), _precision(tally(found, True))) < precision:
            break
        rules.append(rule)
        left = [c for c in left if c not in found]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False where a rule of the list covers a text, true elsewhere; applies to the columns of ``measure``."""
    kept = F.lit(True)
    for rule in reversed(rules):
        covers = F.lit(True)
        for condition in rule:
            covers &= condition.column()
        kept = F.when(covers, F.lit(False)).otherwise(kept)
    return kept


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. ``kept``: false if so, else what the learned rules say.
    """
    shared_dir(documents.sparkSession)
    measures = measure(documents).checkpoint()
    rules = learn_rules(measures, labels)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measures.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept")
    )
