"""Connected components of the title / registry-code graph.

Titles and registry codes are nodes; a session row carrying both links them.
Components are found by iterative minimum-label propagation: each code takes
the smallest label of its titles, each title the smallest label of its codes,
and then each title jumps to the label of its label (pointer jumping), until
no label changes.  The jump makes long title-code chains converge in a
logarithmic number of rounds instead of one round per link.  Every round is a
few joins and aggregations over the distinct edges, and its result is
checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateia.session import ensure_checkpoint_dir


def title_code_edges(raw: DataFrame, title: str = "TITULO_BRASIL", code: str = "CPB_ROE") -> DataFrame:
    """Distinct (title, code) links of the rows having both."""
    return (raw.where(F.col(title).isNotNull() & F.col(code).isNotNull())
               .select(F.col(title).alias("title"), F.col(code).alias("code")).distinct())


def title_components(titles: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every title: ``title, group_title, titles, codes``.

    ``titles`` holds every non-NULL title (isolated ones included); the label of
    a component is its smallest title, so ``group_title`` is that label.
    """
    spark = titles.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = titles.select("title").distinct().withColumn("label", F.col("title")).checkpoint()
    while True:
        code_label = (edges.join(labels, "title").groupBy("code")
                           .agg(F.min("label").alias("label")))
        offered = (edges.join(code_label, "code").groupBy("title")
                        .agg(F.min("label").alias("offered")))
        stepped = (labels.join(offered, "title", "left")
                         .select("title", F.col("label").alias("_old"),
                                 F.least("label", F.coalesce("offered", "label")).alias("label")))
        parents = stepped.select(F.col("title").alias("label"), F.col("label").alias("_parent"))
        updated = (stepped.join(parents, "label", "left")
                          .select("title", F.least("label", F.coalesce("_parent", "label")).alias("label"), "_old")
                          .withColumn("_changed", F.col("label") < F.col("_old"))
                          .checkpoint())
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("title", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("titles"))
    codes = (edges.join(labels, "title").groupBy("label")
                  .agg(F.countDistinct("code").alias("codes")))
    return (labels.join(sizes, "label").join(codes, "label", "left")
                  .select("title", F.col("label").alias("group_title"), "titles",
                          F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes")))
