"""Quality rules for texts: fixed limits, and outliers among the texts of one language and source.

The statistics of clean texts of a site form one cloud. Its centre and shape come from the
half of the texts whose covariance has the smallest determinant, so junk does not pull
them, and texts far outside the cloud are rejected. Everything is computed by Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import written
from opsight.operators.joins import join_dimension

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Texts with fewer words, or with a larger percentage of repeated ones, are rejected outright.
LEAST_WORDS = 50
MOST_REPEATED = 50

# What describes a text, and the least standard deviation that a site is taken to have in it.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.04),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "repeated": ("sqrt(n_repeat_words / n_words)", 0.12),
    "lines": ("sqrt(n_dup_lines / n_words)", 0.04),
}
# Sites with fewer different texts are judged together with others of their language.
LEAST_TEXTS = 50
STEPS = 3
# Half of the squared distances of normal data in four dimensions are smaller.
HALF_OF_NORMAL = 3.357
# The largest squared distance that stays: six standard deviations, as clean texts scatter more than normal data.
FARTHEST = 36.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """Words in windows of three that a text holds twice or more, the first included.

    Sorting the hashes of windows brings equal ones together.
    """
    window = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")),
    )

    def again(ordered: Column) -> Column:
        def same(k: Column) -> Column:
            return F.get(ordered, k)["hash"]

        return F.filter(ordered, lambda x, k: (x["hash"] == same(k - 1)) | (x["hash"] == same(k + 1)))

    starts = F.sort_array(F.transform(bound(F.sort_array(window), again), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    total = F.aggregate(
        starts, start, lambda s, at: F.struct((s["covered"] + F.least(F.lit(WINDOW), at - s["last"])).alias("covered"), at.alias("last"))
    )
    return F.when(F.size(words) >= WINDOW, total["covered"]).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def with_statistics(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = bound(words_of(text), lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("again")))
    return texts.withColumn("_words", counts).select(
        *texts.columns,
        F.col("_words.n").cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        F.col("_words.again").cast("long").alias("n_repeat_words"),
    )


def _with_distance(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each text from the centre of its site.

    Solves for the independent part of one feature after the other.
    """
    joined = join_dimension(points, shapes, "site", "left")
    names = list(FEATURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"centre_{name}")
        for j in range(i):
            rest = rest - F.col(f"root_{i}_{j}") * F.col(f"_z{j}")
        joined = joined.withColumn(f"_z{i}", rest / F.col(f"root_{i}_{i}"))
    distance = sum(F.col(f"_z{i}") ** 2 for i in range(len(names))) / F.col("scale")
    return joined.select(*points.columns, F.coalesce(distance, F.lit(0.0)).alias("distance"))


def _shapes(points: DataFrame) -> DataFrame:
    """The centre of each site and the triangular root of its covariance."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    shapes = points.groupBy("site").agg(
        *[F.avg(name).alias(f"centre_{name}") for name in names],
        *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        rest = F.col(f"cov_{i}_{j}") + (FEATURES[names[i]][1] ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        shapes = shapes.withColumn(f"root_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"root_{j}_{j}"))
    return shapes.drop(*[f"cov_{i}_{j}" for i, j in pairs]).withColumn("scale", F.lit(1.0))


def _half_distance(points: DataFrame) -> DataFrame:
    """The distance that half of a site's texts keep within."""
    return written(points.groupBy("site").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "quality_rules")


def site_shapes(points: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each site, one row per site.

    Starts from medians. Each step takes the half of the texts nearest to the centre and fits them
    anew, which never makes the determinant larger. Distances are then scaled so that half of them
    are as for normal data; a site that is tighter than FEATURES allow is not scaled.
    """
    medians = points.groupBy("site").agg(*[F.percentile_approx(name, 0.5, 1000).alias(f"centre_{name}") for name in FEATURES])
    for i, (_, spread) in enumerate(FEATURES.values()):
        medians = medians.withColumns({f"root_{i}_{j}": F.lit(spread if i == j else 0.0) for j in range(i + 1)})
    shapes = written(medians.withColumn("scale", F.lit(1.0)), "quality_rules")
    for _ in range(STEPS):
        placed = _with_distance(points, shapes)
        near = join_dimension(placed, _half_distance(placed), "site").where("distance <= half")
        shapes = written(_shapes(near), "quality_rules")
    half = _half_distance(_with_distance(points, shapes))
    scale = F.greatest(F.lit(1.0), F.col("half") / HALF_OF_NORMAL)
    return written(shapes.drop("scale").join(half.select("site", scale.alias("scale")), "site"), "quality_rules")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Each text's statistics, whether it fails the fixed limits (``base_failed``), and ``kept``.

    ``site_cols`` name the language, then what narrows the site down. ``distance`` tells how far a text
    lies outside its site; texts beyond FARTHEST are not kept. It is NULL for those that
    fail the limits. A missing text has no words and fails. Missing languages and sources are
    sites of their own. Equal statistics count once for a site, so many copies of a text do
    not make others look odd. Rows are judged one by one, so repeated or missing ids change nothing.
    """
    site = F.to_json(F.struct(*site_cols))
    texts = docs.select(F.col(id_col), site.alias("site"), F.to_json(F.struct(site_cols[0])).alias("language"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = with_statistics(texts).drop("text").withColumn("base_failed", failed)
    features = {name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in FEATURES.items()}
    rows = written(counted.withColumns(features), "quality_rules")
    different = rows.where("NOT base_failed").select("site", "language", *FEATURES).distinct()
    large = different.groupBy("site").agg(F.count(F.lit(1)).alias("_texts")).where(F.col("_texts") >= LEAST_TEXTS)
    large = written(large, "quality_rules")

    def placed(df: DataFrame) -> DataFrame:
        return join_dimension(df, large, "site", "left").withColumn("site", F.when(F.col("_texts").isNull(), F.col("language")).otherwise(F.col("site")))

    points = written(placed(different).select("site", *FEATURES), "quality_rules")
    judged = _with_distance(placed(rows), site_shapes(points))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= FARTHEST)).alias("kept"), distance.alias("distance"),
    )
