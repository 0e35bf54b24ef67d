"""Quality rules: fixed limits, then robust multivariate outliers.

Each document is described by a few transformed statistics. For every language and source
the minimum covariance determinant gives a centre and covariance that junk can't pull away:
concentration steps keep the three quarters of documents that lie closest to the current
estimate and estimate again from them. A group's estimate is drawn
towards that of its language, and a language's towards that of the whole corpus, the more the
fewer documents it has. Documents far from the centre by Mahalanobis distance are rejected. All of it runs as grouped aggregates, so a source that holds a third
of the corpus is pre-aggregated in every task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.staging import corpus_table, small, staged
from lotcast.llm.words import BLANKS, bind, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Spread that a feature has at least, so that a source of nearly alike texts doesn't reject
# ordinary variation.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.12, "capitals": 0.08, "repeated_lines": 0.2, "repeated_words": 0.2, "echoes": 0.08}
# How far the centres of languages, and of the sources of a language, lie apart.
GROUP_SPREAD = {"word_length": 0.4, "symbols": 0.1, "capitals": 0.15, "repeated_lines": 0.1, "repeated_words": 0.1, "echoes": 0.05}
FEATURES = tuple(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
KEPT_SHARE = 0.75
# Four features vary in ordinary texts; repeated lines and passages are mostly absent. This is
# the covariance of the central three quarters of a normal cloud in four dimensions, inverted.
CONSISTENCY = 1.49
CONCENTRATION_STEPS = 3
# Statistics of short texts scatter more: their squared distance shrinks by n / (n + this).
SHORT_WORDS = 100
# Distance that one in a hundred normal vectors of four features exceeds.
MAX_DISTANCE = 3.64
# Documents of a group that weigh as much as all that is known from the larger group, for its
# centre and for its covariance, which the first few documents can't fix at all.
PRIOR_DOCUMENTS = {"m": 10, "c": 60}
SPENT_DOCUMENTS = {"m": 0, "c": len(FEATURES)}
# Up to this many groups, their estimates (some 500 bytes each) are sent to every task, so
# that the documents of a large source stay spread until they are aggregated.
BROADCAST_GROUPS = 20_000


def repeated_words(found: Column) -> Column:
    """Words that lie in windows of WINDOW words which occur at least twice in the array."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda e, i: (F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"]))
            return F.array_sort(F.transform(twice, lambda e: e["i"]))

        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.aggregate(bind(ordered, starts), zero, step, lambda a: a["n"]))

    window = lambda w: lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    hashes = bind(F.transform(found, lambda w: F.xxhash64(w)), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window(w)))
    return F.when(F.size(found) <= WINDOW, 0).otherwise(bind(hashes, covered)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every row; a null text counts
    as empty."""
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", "lang", "source", text.alias("text"), words(F.col("text")).alias("words"))
    line = F.filter(F.split("text", "\n"), lambda s: F.length(F.btrim(s, F.lit(" \t\n\r\x0b\x0c"))) > 0)
    return cut.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(line).cast("long").alias("n_lines"),
        bind(line, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        bind(F.col("words"), lambda w: F.size(F.filter(w, lambda x, i: F.get(w, i - 1) == x))).cast("long").alias("n_echoes"),
    )


def features() -> dict[str, Column]:
    """The judged vector of a text from its counts: log word length, and roots of shares,
    which make rare things comparable with common ones. Null for a text without words."""
    share = lambda part, whole: F.sqrt(F.try_divide(part, whole))
    return {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": share("n_symbols", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "echoes": share("n_echoes", "n_words"),
    }


def _total(terms: list[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def _distance() -> Column:
    """Squared Mahalanobis distance: the deviation times the whitening matrix ``w``."""
    d = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(FEATURES)]
    z = [_total([F.col(f"w{i}{j}") * d[j] for j in range(i + 1)]) for i in range(len(d))]
    return _total([v * v for v in z]) * F.col("n_words") / (F.col("n_words") + SHORT_WORDS)


def _whitened(estimate: DataFrame) -> DataFrame:
    """Add the inverse ``w`` of the Cholesky factor ``l`` of the covariance ``c``."""
    size, c = range(len(FEATURES)), F.col
    for j in size:
        rest = lambda i: c(f"c{i}{j}") - _total([c(f"l{i}{k}") * c(f"l{j}{k}") for k in range(j)])
        estimate = estimate.withColumn(f"l{j}{j}", F.sqrt(F.greatest(rest(j), F.lit(1e-9))))
        estimate = estimate.withColumns({f"l{i}{j}": rest(i) / c(f"l{j}{j}") for i in size if i > j})
    for i in size:
        row = {f"w{i}{j}": -_total([c(f"l{i}{k}") * c(f"w{k}{j}") for k in range(j, i)]) / c(f"l{i}{i}") for j in range(i)}
        estimate = estimate.withColumns(row | {f"w{i}{i}": 1 / c(f"l{i}{i}")})
    return estimate.drop(*[f"l{i}{j}" for i, j in PAIRS])


def robust_estimates(points: DataFrame, group: str) -> DataFrame:
    """Minimum-covariance-determinant centre ``m`` and covariance ``c`` for each ``group``, and
    the number ``n`` of central rows that they come from.

    ``points`` has the FEATURES and ``n_words``. The start is the median and the median
    absolute deviation of each feature.
    """
    x = [F.col(name) for name in FEATURES]
    floor = [spread**2 for spread in LEAST_SPREAD.values()]
    middle = points.groupBy(group).agg(*[F.percentile_approx(v, 0.5).alias(f"m{i}") for i, v in enumerate(x)])
    estimate = points.join(small(staged(middle), BROADCAST_GROUPS), group).groupBy(group).agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(x))],
        *[(F.pow(1.4826 * F.percentile_approx(F.abs(v - F.col(f"m{i}")), 0.5), 2) + floor[i]).alias(f"c{i}{i}") for i, v in enumerate(x)],
    )
    estimate = staged(estimate.withColumns({f"c{i}{j}": F.lit(0.0) for i, j in PAIRS if i > j}))
    for _ in range(CONCENTRATION_STEPS):
        known = small(staged(_whitened(estimate)), BROADCAST_GROUPS)
        measured = points.join(known, group).select(group, *FEATURES, _distance().alias("d"))
        limit = staged(measured.groupBy(group).agg(F.percentile_approx("d", KEPT_SHARE).alias("limit")))
        near = measured.join(small(limit, BROADCAST_GROUPS), group).where("d <= limit")
        estimate = staged(
            near.groupBy(group).agg(
                F.count("*").alias("n"),
                *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
                *[(CONSISTENCY * F.covar_pop(x[i], x[j]) + (floor[i] if i == j else 0)).alias(f"c{i}{j}") for i, j in PAIRS],
            )
        )
    return estimate


def drawn_together(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Whitened estimate for each row of ``groups``, whose columns ``own``, ``language`` and
    ``corpus`` name ever larger groups in ``estimates``.

    A group of n documents, less SPENT_DOCUMENTS, keeps n / (n + PRIOR_DOCUMENTS) of its own
    estimate. The rest comes from the larger group; what that may shift the centre by is added to the covariance."""
    counted = lambda e, kind: F.greatest(e["n"] - SPENT_DOCUMENTS[kind], F.lit(0))
    own = lambda e, kind: counted(e, kind) / (counted(e, kind) + PRIOR_DOCUMENTS[kind])
    values = [f"m{i}" for i in range(len(FEATURES))] + [f"c{i}{j}" for i, j in PAIRS]
    known = groups
    for level in ("own", "language", "corpus"):
        known = known.join(small(estimates.select(F.col("cell").alias(level), F.struct("n", *values).alias(f"{level}_e")), BROADCAST_GROUPS), level)
    between = {f"c{i}{i}": spread**2 for i, spread in enumerate(GROUP_SPREAD.values())}
    for level, larger in (("language", "corpus"), ("own", "language")):
        e, wide = F.col(f"{level}_e"), F.col(f"{larger}_e")
        shift = F.pow(1 - own(e, "m"), 2)
        mixed = [(own(e, v[0]) * e[v] + (1 - own(e, v[0])) * wide[v] + shift * between.get(v, 0.0)).alias(v) for v in values]
        known = known.withColumn(f"{level}_e", F.struct(e["n"].alias("n"), *mixed))
    return _whitened(staged(known.select("own", *[F.col("own_e")[v].alias(v) for v in values])))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` of every row.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows.
    Null and empty texts fail. Null languages and sources form groups of their own. A group of
    any size is judged, a small one mostly by what is usual in its language and in the corpus.
    Repeated rows are judged each; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Null values are left out of the JSON text, so the level keeps the three apart.
    cell = lambda level, *names: F.to_json(F.struct(F.lit(level).alias("level"), *names))
    levels = {"own": cell(2, "lang", "source"), "language": cell(1, "lang"), "corpus": cell(0)}
    counted = staged(text_statistics(docs)).withColumn("base_failed", failed).withColumns(levels)
    points = counted.where("not base_failed").withColumns(features())
    each = points.select(F.explode(F.array(*levels)).alias("cell"), "n_words", *FEATURES)
    estimates = robust_estimates(staged(each), "cell")
    groups = staged(points.select(*levels).distinct())
    known = small(staged(drawn_together(groups, estimates)), BROADCAST_GROUPS)
    judged = counted.withColumns(features()).join(known, "own", "left").withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(_distance())))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_verdicts(corpus_table(spark, sf_dir, "documents"))
