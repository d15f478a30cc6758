"""Encode each prescriber's drugs as a sparse feature vector for Spark MLlib."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators.lookup import Lookup
from zonelake.operators.ordered import add_row_index
from zonelake.tables import build_schema
from zonelake.workspace import save

_SPARSE = 0


class Vocabulary:
    """A persisted mapping from each distinct value of column ``name`` to a ``dimension`` index."""

    def __init__(self, df: DataFrame, name: str):
        indexed_df = add_row_index(
            save(df.select(name).distinct()), [name], "dimension"
        )
        self.lookup = Lookup(
            indexed_df.withColumn("dimension", F.col("dimension").cast("int")), [name]
        )
        self.size = self.lookup.table.count()

    def save_vectors(self, df: DataFrame) -> DataFrame:
        """Save ``df`` with ``indices`` and ``values`` combined into a sparse ``features`` vector.

        Indices must be in ascending order. Spark has no built-in function to create a sparse
        vector, so this writes an equivalent struct and reads it back as ``VectorUDT``.
        """
        passthrough_df = df.drop("indices", "values")
        fields = F.lit(_SPARSE).cast("byte").alias("type"), F.lit(self.size).alias(
            "size"
        )
        vector = F.struct(*fields, "indices", "values").alias("features")
        features_df = df.select(*passthrough_df.columns, vector)
        return save(
            features_df,
            read_as=build_schema(passthrough_df.schema, features=VectorUDT()),
        )
