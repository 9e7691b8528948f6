"""Quality rules: fixed limits, then robust multivariate outliers.

Documents with too few words or mostly repeated ones fail the fixed limits.  For
the others, each (language, source) group gets its own centre and covariance of
the transformed counts, as minimum-covariance-determinant estimates: fitted to
the three quarters of the group that lie closest together, so that junk cannot
pull them.  A document too far from its group's centre, by Mahalanobis distance,
is rejected.  A group too small to tell junk from the rest takes the estimates of
its language, and a language too small those of all documents.

The estimates come from concentration steps over the whole table.  A step finds
each group's distance limit with a quantile sketch and then sums the moments of
the documents within it, so a group of any size is only ever aggregated.

Defined cases: a missing language or source is a group of its own; a document
alone in the table is its centre and stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateia.llm.text_stats import with_counts
from plateia.session import ensure_checkpoint_dir, ship_with_tasks

#: The compared values, each with a spread that is normal in any group, however alike its documents are.
FEATURES = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.08,
    "n_symbols / n_words": 0.05,
    "n_repeat_words / n_words": 0.12,
    "ln(1 + n_dup_lines)": 0.7,
}
SIZE = len(FEATURES)
#: Share of a group that the estimates are fitted to, and the factor that makes its covariance that of a whole
#: normal group: 0.75 over the chance that a chi-square value of 7 degrees is below the 0.75 quantile of 5 degrees.
CORE_SHARE, CORE_FACTOR = 0.75, 1.41
STEPS = 4
#: Documents that a group's estimates must rest on; with fewer, junk could be among them.
LEAST_CORE = 15
#: What estimates are made for: a source within a language, a language, and all documents.
SOURCE, LANGUAGE, ALL = range(3)
KEY = ["level", "lang", "source"]
#: Squared distance beyond which a document is rejected; a normal group has one such document in 70 million.
MAX_DISTANCE = 45.0

ship_with_tasks(__name__)


def squared_distance(centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of the ``x`` column; ``inverse`` has the matrix row by row."""
    off = [F.get("x", F.lit(i)) - F.get(centre, F.lit(i)) for i in range(SIZE)]
    return sum((F.get(inverse, F.lit(i * SIZE + j)) * off[i] * off[j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with the columns of their group."""
    groups = groups.withColumnsRenamed({"level": "_level", "lang": "_lang", "source": "_source"})
    same = (rows.level == groups._level) & rows.lang.eqNullSafe(groups._lang) & rows.source.eqNullSafe(groups._source)
    return rows.join(groups, same, "left").drop("_level", "_lang", "_source")


def estimates(moments: DataFrame) -> DataFrame:
    """``level, lang, source, n, centre, inverse`` from each group's row of sums."""
    least = np.diag(np.square(list(FEATURES.values())))

    def run(batches):
        for batch in batches:
            n = np.array(batch["n"].to_pylist(), float)[:, None]
            centre = np.array(batch["sums"].to_pylist(), float).reshape(-1, SIZE) / n
            squares = (np.array(batch["products"].to_pylist(), float) / n).reshape(-1, SIZE, SIZE)
            spread = CORE_FACTOR * (squares - centre[:, :, None] * centre[:, None, :]) + least
            inverse = np.linalg.inv(spread).reshape(-1, SIZE * SIZE)
            columns = [*map(batch.column, KEY), batch["n"], pa.array(list(centre), pa.list_(pa.float64())),
                       pa.array(list(inverse), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "n", "centre", "inverse"])

    return moments.mapInArrow(run, "level int, lang string, source string, n bigint, centre array<double>, inverse array<double>")


def fit_groups(rows: DataFrame) -> DataFrame:
    """Robust centre and inverse covariance of every group of ``level, lang, source, x``."""
    value = [F.get("x", F.lit(i)) for i in range(SIZE)]
    start = [F.lit(float(a == b) / spread ** 2) for a, spread in enumerate(FEATURES.values()) for b in range(SIZE)]
    groups = rows.groupBy(*KEY).agg(
        F.array(*(F.percentile_approx(v, 0.5) for v in value)).alias("centre")).withColumn("inverse", F.array(*start))
    for _ in range(STEPS):
        far = with_group(rows, groups.checkpoint()).select(
            *KEY, "x", squared_distance(F.col("centre"), F.col("inverse")).alias("distance"))
        limits = far.groupBy(*KEY).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = with_group(far, limits).where(F.col("distance") <= F.col("limit"))
        groups = estimates(core.groupBy(*KEY).agg(
            F.count("*").alias("n"), F.array(*map(F.sum, value)).alias("sums"),
            F.array(*(F.sum(a * b) for a in value for b in value)).alias("products")))
    return groups.checkpoint()


def at_levels(rows: DataFrame) -> DataFrame:
    """Each of ``lang, source, x`` in its source's group, its language's and that of all documents."""
    group = lambda level, *names: F.struct(F.lit(level).alias("level"), *(
        (F.col(name) if name in names else F.lit(None).cast("string")).alias(name) for name in KEY[1:]))
    levels = F.array(group(SOURCE, "lang", "source"), group(LANGUAGE, "lang"), group(ALL))
    return rows.select(F.explode(levels).alias("_group"), "x").select("_group.*", "x")


def with_fallback(groups: DataFrame) -> DataFrame:
    """The groups of sources; those with too few documents have the estimates of the next level that has enough."""
    fitted = F.struct("centre", "inverse")
    enough = F.when(F.col("n") >= LEAST_CORE, fitted)
    languages = groups.where(F.col("level") == LANGUAGE).select(F.col("lang").alias("_lang"), enough.alias("_language"))
    everything = groups.where(F.col("level") == ALL).select(fitted.alias("_all"))  # one row
    sources = groups.where(F.col("level") == SOURCE).withColumn("_own", enough)
    return (sources.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).crossJoin(F.broadcast(everything))
                   .withColumn("_best", F.coalesce("_own", "_language", "_all")).select(*KEY, "_best.centre", "_best.inverse"))


def judge(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` of every document."""
    ensure_checkpoint_dir(docs.sparkSession)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    counted = (with_counts(docs, "doc_id", "lang", "source").withColumn("base_failed", failed)
               .withColumn("x", F.when(~failed, F.array(*map(F.expr, FEATURES)))).checkpoint())
    groups = with_fallback(fit_groups(at_levels(counted.where(~F.col("base_failed")))))
    distance = F.when(~F.col("base_failed"), squared_distance(F.col("centre"), F.col("inverse")))
    return (with_group(counted.withColumn("level", F.lit(SOURCE)), groups).withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
            .drop(*KEY, "x", "centre", "inverse"))
