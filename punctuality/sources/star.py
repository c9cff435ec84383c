"""Loading the star schema: one fact and four dimensions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.sources import schemas as S


class SchemaError(ValueError):
    """A source lacks a required column or holds one of an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against a declared schema and cast to the declared types.

    Required columns come first in declared order; any extra columns follow
    unchanged. Casting a column of another numeric or temporal type is allowed,
    a missing column is an error.
    """
    fields = df.schema.fields
    present = {f.name: f.dataType for f in fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table} lacks columns {missing}")
    leading = [(f.name, f.dataType) for f in fields[: len(schema.fields)]]
    if leading == [(f.name, f.dataType) for f in schema.fields]:
        return df
    declared = []
    for f in schema.fields:
        col = F.col(f"`{f.name}`")
        if present[f.name] != f.dataType:
            if isinstance(present[f.name], (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
                raise SchemaError(f"{table}.{f.name} is {present[f.name]}, expected {f.dataType}")
            col = col.cast(f.dataType)
        declared.append(col.alias(f.name))
    names = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


@dataclass
class Star:
    """The five input tables, conformed to their declared schemas."""

    fact: DataFrame
    dates: DataFrame
    patterns: DataFrame
    users: DataFrame
    routes: DataFrame
    looked_up: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.fact.sparkSession

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet", fact_path: str | None = None) -> "Star":
        """Read ``<folder>/<table>.<fmt>`` for each table of the star.

        ``fact_path`` reads the fact from elsewhere, for example the table a
        batch load wrote, partitioned by service month.
        """
        paths = {name: f"{folder.rstrip('/')}/{name}.{fmt}" for name in S.TABLES}
        if fact_path:
            paths[S.FACT] = fact_path
        frames = {
            name: conform(read_table(spark, path, fmt), S.SCHEMAS[name], name)
            for name, path in paths.items()
        }
        return cls.from_frames(frames)

    @classmethod
    def from_tables(cls, spark: SparkSession, names: dict[str, str] | None = None) -> "Star":
        """Read the star from catalog tables; ``names`` maps table roles to catalog names."""
        names = names or {}
        frames = {
            name: conform(spark.table(names.get(name, name)), S.SCHEMAS[name], name)
            for name in S.TABLES
        }
        return cls.from_frames(frames)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Star":
        return cls(
            fact=frames[S.FACT],
            dates=frames[S.DATES],
            patterns=frames[S.PATTERNS],
            users=frames[S.USERS],
            routes=frames[S.ROUTES],
        )

    def with_fact(self, fact: DataFrame) -> "Star":
        """The same dimensions over another fact, for example a deduplicated one."""
        return Star(fact, self.dates, self.patterns, self.users, self.routes, self.looked_up)


def load_star(spark: SparkSession, folder: str) -> Star:
    return Star.load(spark, folder)
