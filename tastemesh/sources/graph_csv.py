"""Read and write node and relationship CSV files in the bulk import format of graph databases.

The header declares each column's role or type, such as `user_id:ID(User)`, `:END_ID(Business)` or `rating:int`. Each
label has its own ID space. Null is written as an empty field and the empty string as `""`, to keep the two distinct.
"""

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.sources.files import CSV_DIALECT

# Multiline CSV files are not splittable, so limit the size of each file.
RECORDS_PER_FILE = 1_000_000

_DIALECT = CSV_DIALECT | {"lineSep": "\n"}


class GraphCsvLayout(ABC):
    """The CSV layout of one directory. `properties` maps property names to `string`, `int`, `long` or `double`."""

    name: str
    properties: dict[str, str]

    @property
    @abstractmethod
    def _id_headings(self) -> dict[str, str]:
        """Mapping of id column names to their CSV headers."""

    @property
    @abstractmethod
    def _tag(self) -> tuple[str, str]:
        """The header and constant value of the last column."""

    def write(
        self, df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
    ) -> None:
        """Write the id and property columns to a new directory without a shuffle. Every file includes the header."""
        output_columns = [
            F.col(name).cast(dtype).alias(header)
            for name, header, dtype in self._columns()
        ]
        tag_header, tag_value = self._tag
        output_df = df.select(*output_columns, F.lit(tag_value).alias(tag_header))
        output_df.write.options(**_DIALECT, maxRecordsPerFile=records_per_file).csv(
            path, emptyValue='""'
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files produced by `write`. The scan fails on a header mismatch or a value of the wrong type."""
        columns = self._columns()
        schema = ", ".join(
            [
                *(f"`{header}` {dtype}" for _, header, dtype in columns),
                f"`{self._tag[0]}` string",
            ]
        )
        # Spark also parses `""` as null unless `nullValue` is set to something else.
        reader = spark.read.options(
            **_DIALECT, nullValue=uuid.uuid4().hex, multiLine=True, enforceSchema=False
        )
        raw_df = reader.csv(path, schema, mode="FAILFAST")
        return raw_df.select(
            *(F.col(f"`{header}`").alias(name) for name, header, _ in columns)
        )

    def _columns(self) -> list[tuple[str, str, str]]:
        id_columns = [
            (name, header, "string") for name, header in self._id_headings.items()
        ]
        return id_columns + [
            (name, f"{name}:{dtype}", dtype) for name, dtype in self.properties.items()
        ]


@dataclass(frozen=True, eq=False)
class NodeLayout(GraphCsvLayout):
    """The layout for nodes of one label. `key` names the id column."""

    name: str
    label: str
    key: str
    properties: dict[str, str]

    @property
    def _id_headings(self) -> dict[str, str]:
        return {self.key: f"{self.key}:ID({self.label})"}

    @property
    def _tag(self) -> tuple[str, str]:
        return ":LABEL", self.label


@dataclass(frozen=True, eq=False)
class RelationshipLayout(GraphCsvLayout):
    """The layout for relationships of one type, from `start_id` to `end_id`.

    `value` names the property used as the edge weight. If it is unset, every edge has weight 1.
    """

    name: str
    start: NodeLayout
    type: str
    end: NodeLayout
    properties: dict[str, str]
    value: str | None = None

    @property
    def _id_headings(self) -> dict[str, str]:
        return {
            "start_id": f":START_ID({self.start.label})",
            "end_id": f":END_ID({self.end.label})",
        }

    @property
    def _tag(self) -> tuple[str, str]:
        return ":TYPE", self.type
