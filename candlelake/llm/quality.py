"""Quality rules that vote, weighed by weak supervision.

Each rule looks at measures of a whole text and votes that the text is good,
votes that it is bad, or abstains. No labels are needed: expectation
maximisation over the observed vote patterns estimates how far each rule's votes
can be trusted, and a document is kept if its posterior probability of being good is at
least one half. All steps are SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, spare_name, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# A word of letters, digits and marks, with at most one punctuation mark on each side.
PLAIN_WORD = r"""(?<!\S)["'(¿¡«“„]?\p{L}[\p{L}\p{M}\p{N}'’-]*+[.,;:!?"')»”“…]?(?!\S)"""

# Texts below this many words, or with more than this percentage of words in
# repeated three-word windows, fail without a vote.
LEAST_WORDS = 50
MOST_REPEATED = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_plain_words")

# A rule is a ratio with two bounds: up to the first it votes good, from the
# second on it votes bad, and between them it abstains. Without a first bound
# the rule only finds faults: a text that lacks the fault gets no vote from it.
RULES: dict[str, tuple[Callable[[], Column], float | None, float]] = {
    "symbols": (lambda: F.try_divide("n_symbols", "n_words"), 0.05, 0.2),
    "odd_words": (lambda: 1 - F.try_divide("n_plain_words", "n_words"), 0.15, 0.4),
    "word_length": (lambda: F.abs(F.try_divide("word_chars", "n_words") - 6.5), 2.5, 5.0),
    "repeated_words": (lambda: F.try_divide("n_repeat_words", "n_words"), None, 0.35),
    "repeated_lines": (lambda: F.try_divide("n_dup_lines", "n_lines"), None, 0.4),
    "capitals": (lambda: F.try_divide("n_capitals", "word_chars"), None, 0.4),
}

# Where the estimates start: the share of good texts, and how often a rule votes
# bad, abstains and votes good on good and on bad texts. The start keeps weighing
# as much as this share of all texts, so the classes never swap their meaning.
START_GOOD = 0.85
START_ON_GOOD, START_ON_BAD = (0.02, 0.38, 0.6), (0.5, 0.3, 0.2)
START_WEIGHT, ROUNDS = 0.02, 40


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Where some window hash repeats, the hashes are sorted together with their
    positions, so that equal windows become neighbours. The cost is at most
    that of a sort, for any text.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.when(i == 0, F.lit(3)).otherwise(F.least(F.lit(3), at - starts[i - 1])))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(hashes: Column) -> Column:
        def starts(order: Column) -> Column:
            same = F.filter(order, lambda x, i: ((i > 0) & (x["hash"] == order[F.greatest(i - 1, F.lit(0))]["hash"]))
                            | ((i < F.size(order) - 1) & (x["hash"] == order[F.least(i + 1, F.size(order) - 1)]["hash"])))
            return F.sort_array(F.transform(same, lambda x: x["at"]))

        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(_with(_with(F.sort_array(keyed), starts), covered)))

    def windows(codes: Column) -> Column:
        last = F.size(codes) - 3
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(codes[i], codes[i + 1], codes[i + 2]))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_with(_with(codes, windows), repeats))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the ``MEASURES`` of each whole text, all bigint.
    A null text measures as an empty one. Input columns of these names are replaced."""
    words, split_lines = spare_name(documents, "words"), spare_name(documents, "lines")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in MEASURES]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")

    def without(pattern: str) -> Column:
        return F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))

    split = documents.select(*kept, F.array_remove(F.split(whole, SPACES), "").alias(words), lines.alias(split_lines),
                             without(SYMBOLS).alias("n_symbols"), without(r"\p{Lu}+").alias("n_capitals"),
                             F.regexp_count(whole, F.lit(PLAIN_WORD)).alias("n_plain_words"))
    numbers = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")), "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(split_lines) - F.size(F.array_distinct(split_lines)),
        "n_repeat_words": repeated_words(F.col(words)), "n_lines": F.size(split_lines),
        "n_capitals": F.col("n_capitals"), "n_plain_words": F.col("n_plain_words"),
    }
    return split.select(*kept, *[numbers[name].cast("long").alias(name) for name in MEASURES])


def votes() -> Column:
    """Votes of all rules on a measured text: 1 good, -1 bad, 0 abstains. A
    text without words gets no vote."""
    return F.array(*[F.coalesce(F.when(ratio() >= bad, -1).when(ratio() <= F.lit(good), 1), F.lit(0))
                     for ratio, good, bad in RULES.values()])


def posterior(vote: Column, fit: Column) -> Column:
    """Probability that a text with these votes is good, under the estimates."""
    evidence = F.transform(vote, lambda v, rule: F.ln(fit["on_good"][rule][v + 1] / fit["on_bad"][rule][v + 1]))
    return 1 / (1 + F.exp(-F.aggregate(evidence, F.ln(fit["good"] / (1 - fit["good"])), lambda a, b: a + b)))


def estimate(measured: DataFrame) -> DataFrame:
    """One row with the estimates: ``good``, the share of good texts, and
    ``on_good`` and ``on_bad``, how often each rule votes bad, abstains and
    votes good on the texts of either class.

    The vote patterns of all texts are counted first. There are at most three
    to the power of the number of rules, so the refinement runs on one small row.
    """
    patterns = measured.groupBy(votes().alias("vote")).agg(F.count("*").cast("double").alias("n"))
    together = patterns.agg(F.array_sort(F.collect_list(F.struct("vote", "n"))).alias("patterns"), F.sum("n").alias("texts"))
    weight = F.greatest(START_WEIGHT * F.col("texts"), F.lit(1.0))

    def total(rows: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda sum_, row: sum_ + value(row))

    def refined(state: Column, _: Column) -> Column:
        weighed = F.transform("patterns", lambda p: F.struct(
            p["vote"].alias("vote"), (p["n"] * posterior(p["vote"], state)).alias("good"), p["n"].alias("n")))

        def next_state(rows: Column) -> Column:
            def rates(start: tuple[float, ...], part: Callable[[Column], Column]) -> Column:
                def rate(rule: int, outcome: int) -> Column:
                    given = total(rows, lambda p: F.when(p["vote"][rule] == outcome - 1, part(p)).otherwise(0.0))
                    return (given + weight * start[outcome]) / (total(rows, part) + weight)
                return F.array(*[F.array(*[rate(rule, outcome) for outcome in range(3)]) for rule in range(len(RULES))])

            share = (total(rows, lambda p: p["good"]) + weight * START_GOOD) / (F.coalesce("texts", F.lit(0.0)) + weight)
            return F.struct(share.alias("good"), rates(START_ON_GOOD, lambda p: p["good"]).alias("on_good"),
                            rates(START_ON_BAD, lambda p: p["n"] - p["good"]).alias("on_bad"))

        return _with(weighed, next_state)

    def repeated(rates: tuple[float, ...]) -> Column:
        return F.array_repeat(F.array(*map(F.lit, rates)), len(RULES))

    start = F.struct(F.lit(START_GOOD).alias("good"), repeated(START_ON_GOOD).alias("on_good"), repeated(START_ON_BAD).alias("on_bad"))
    return together.select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, refined).alias("fit"))


def judge(measured: DataFrame) -> DataFrame:
    """Measured documents with ``base_failed``, ``quality`` (the posterior
    probability) and ``kept``. Reads its input twice, so pass stored rows."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    fit = estimate(measured.where(~failed)).first()["fit"]
    known = F.struct(F.lit(fit["good"]).alias("good"), *[F.array(*[F.array(*map(F.lit, rule)) for rule in fit[name]]).alias(name)
                                                         for name in ("on_good", "on_bad")])
    return (measured.withColumn("base_failed", failed).withColumn("quality", posterior(votes(), known))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return judge(stored(measure(documents).drop("text"), "quality")).select(
        "doc_id", *MEASURES[:5], "base_failed", "kept", "quality")
