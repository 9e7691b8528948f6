"""Map shapes: GeoJSON feature collections read into one row per state code.

A feature collection is one JSON document, read with Spark's multi-line JSON
reader.  The geometry is kept as GeoJSON text (declared as a string), so
Polygon and MultiPolygon features share one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COLLECTION = ("type string, features array<struct<type: string, "
               "properties: struct<sigla: string>, geometry: string>>")


def read_feature_collection(spark: SparkSession, path: str, key: str = "sigla") -> DataFrame:
    """``sigla, geometry`` rows from GeoJSON feature-collection files at ``path``."""
    schema = _COLLECTION.replace("sigla", key)
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    features = doc.select(F.explode("features").alias("f"))
    return features.select(F.col(f"f.properties.{key}").alias("sigla"), F.col("f.geometry").alias("geometry"))


def write_feature_collection(shapes: DataFrame, path: str) -> None:
    """Store ``sigla, geometry`` rows as one GeoJSON feature collection (one JSON document).

    GeoJSON keeps a map layer in one document, so the features are gathered
    into one row: meant for map layers (one feature per state), not for data
    that grows with sessions.
    """
    feature = F.concat(F.lit('{"type":"Feature","properties":'),
                       F.to_json(F.struct(F.col("sigla"))), F.lit(',"geometry":'), F.col("geometry"), F.lit("}"))
    collection = shapes.agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                     F.concat_ws(",", F.collect_list(feature)), F.lit("]}")).alias("value"))
    collection.coalesce(1).write.mode("errorifexists").text(path)
