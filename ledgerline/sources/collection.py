"""Document-store collections through Spark's MongoDB connector.

The connector is a separate package (``org.mongodb.spark:mongo-spark-connector``
for Scala 2.13); when it is not on the classpath these functions raise a clear
error instead of failing deep inside Spark. Reading pushes an optional
aggregation pipeline to the store, so filters run before rows leave it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = "mongodb"


class ConnectorMissing(RuntimeError):
    """The document-store connector is not installed in this Spark session."""


def _require_connector(spark: SparkSession) -> None:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("com.mongodb.spark.sql.connector.MongoTableProvider")
    except Exception as exc:
        raise ConnectorMissing(
            "add org.mongodb.spark:mongo-spark-connector_2.13 to spark.jars.packages") from exc


def read_collection(spark: SparkSession, uri: str, database: str, collection: str,
                    schema: T.StructType | None = None, pipeline: Sequence[dict] | None = None,
                    drop_id: bool = True) -> DataFrame:
    """Scan a collection into a typed table; ``pipeline`` is passed to the store."""
    _require_connector(spark)
    reader = (spark.read.format(FORMAT).option("connection.uri", uri)
              .option("database", database).option("collection", collection))
    if pipeline:
        reader = reader.option("aggregation.pipeline", json.dumps(list(pipeline)))
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("_id", T.StringType())]))
    df = reader.load()
    return df.drop("_id") if drop_id and "_id" in df.columns else df


def write_collection(df: DataFrame, uri: str, database: str, collection: str,
                     id_field: str | None = None) -> None:
    """Append rows to a collection; with ``id_field`` each row replaces the
    document with the same id (one document per key)."""
    _require_connector(df.sparkSession)
    out = df.withColumn("_id", F.col(id_field)) if id_field else df
    writer = (out.write.format(FORMAT).mode("append").option("connection.uri", uri)
              .option("database", database).option("collection", collection))
    if id_field:
        writer = writer.option("operationType", "replace").option("idFieldList", "_id")
    writer.save()
