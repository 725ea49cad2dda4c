"""Read and write tables in external systems through any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExternalTable:
    """An external table defined by its data source format, name (a path for file formats) and options.

    If ``in_catalog`` is set, ``table`` names a Spark catalog table stored in that format.
    """

    format: str
    table: str
    # Options may contain credentials, so keep them out of logs and error messages.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_catalog: bool = False

    def source_options(self) -> dict[str, str]:
        """Return the data source options, with the table set as ``dbtable`` for JDBC or ``path`` otherwise."""
        return {
            **self.options,
            "dbtable" if self.format == "jdbc" else "path": self.table,
        }

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        writer = df.write.format(self.format).mode("overwrite")
        if self.in_catalog:
            writer.options(**self.options).saveAsTable(self.table)
        else:
            writer.options(**self.source_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current contents."""
        if self.in_catalog:
            return spark.table(self.table)
        return spark.read.format(self.format).options(**self.source_options()).load()
