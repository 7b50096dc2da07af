"""Map layers as newline-delimited GeoJSON, which tile builders and GIS tools read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.sinks.store import Layout, TableStore


class MapStore(TableStore):
    """Stores maps under `root`, each as a `<map>.geojsonl` folder with one feature per line."""

    FORMAT = "text"
    SUFFIX = ".geojsonl"

    def replace_layers(
        self, name: str, features: DataFrame, layer_column: str
    ) -> DataFrame:
        """Overwrite the map with the `feature` strings, partitioned by `layer_column`.

        The feature properties must contain all other columns. Returns the rows read back from disk.
        """
        layout = Layout(partition_by=(layer_column,))
        stored_df = self.replace(name, features.select("feature", layer_column), layout)
        feature_schema = StructType().add("properties", features.drop("feature").schema)
        return stored_df.withColumn(
            "parsed", F.from_json("feature", feature_schema)
        ).select("parsed.properties.*", "feature")
