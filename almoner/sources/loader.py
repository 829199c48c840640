"""Scanning the raw extracts into DataFrames of the declared schemas.

Every table is read lazily. Conforming it to its declared schema is a single
projection, so Catalyst still prunes columns and pushes filters into the
Parquet scan of whichever query uses the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.sources.schemas import SCHEMAS, TABLES


class SourceSchemaError(ValueError):
    """A raw extract lacks a declared column or holds a value of another type."""


class Sources(Mapping[str, DataFrame]):
    """The twelve conformed source tables, by name and as attributes.

    A table may be given as a DataFrame or as a function that loads it; a
    loader runs on first use only, so a query never lists or reads the
    footers of tables it does not touch.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        raw: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self._tables = dict(tables)
        self._raw = dict(raw or {})

    def __getitem__(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = value()
            self._tables[name] = value
        return value

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("_tables", {}):
            return self[name]
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        raw = {k: v for k, v in self._raw.items() if k not in tables}
        return Sources(merged, raw)

    def where(self, name: str, predicate: Column) -> DataFrame:
        """Table ``name`` restricted by ``predicate``, with the predicate read by the scan.

        Conforming wraps string columns in an expression that Parquet cannot
        filter on, so when the raw extract is at hand the predicate is also
        applied to it before conforming, where it reaches the file scan.  Only
        predicates that treat an empty string like NULL (comparisons with
        non-empty literals, conditions on non-string columns) may be given.
        """
        if name in self._raw:
            return conform(self._raw[name]().where(predicate), name).where(predicate)
        return self[name].where(predicate)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _empty_to_null(c: Column, dtype: T.DataType) -> Column:
    """Turn '' into NULL in a string column or in the string fields of list elements."""
    if isinstance(dtype, T.StringType):
        return F.nullif(c, F.lit(""))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        st = dtype.elementType

        def fix(x: Column) -> Column:
            fields = [
                (F.nullif(x[f.name], F.lit("")) if isinstance(f.dataType, T.StringType) else x[f.name]).alias(f.name)
                for f in st.fields
            ]
            return F.when(x.isNull(), F.lit(None).cast(st)).otherwise(F.struct(*fields))

        return F.transform(c, fix)
    return c


def _empty_count(c: Column, dtype: T.DataType) -> Column:
    """Number of '' values a column holds in one row, list-element fields included."""
    if isinstance(dtype, T.StringType):
        return F.when(c == F.lit(""), 1).otherwise(0)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        names = [f.name for f in dtype.elementType.fields if isinstance(f.dataType, T.StringType)]
        if not names:
            return F.lit(0)

        def add(acc: Column, x: Column) -> Column:
            hits = [F.when(x[n] == F.lit(""), 1).otherwise(0) for n in names]
            total = hits[0]
            for h in hits[1:]:
                total = total + h
            return acc + total

        return F.coalesce(F.aggregate(c, F.lit(0), add), F.lit(0))
    return F.lit(0)


def _conform_column(raw_schema: T.StructType, name: str, field: T.StructField, table: str) -> Column:
    if name not in raw_schema.fieldNames():
        raise SourceSchemaError(f"{table}: missing column {name}")
    have = raw_schema[name].dataType
    want = field.dataType
    c = F.col(name)
    if have == want:
        return c
    atomic = (T.AtomicType, T.NullType)
    if not (isinstance(have, atomic) and isinstance(want, atomic)):
        raise SourceSchemaError(f"{table}.{name}: declared {want.simpleString()}, found {have.simpleString()}")
    converted = c.try_cast(want)
    lost = converted.isNull()
    if not isinstance(have, T.StringType):
        # A number or time that comes back different was rounded or cut.
        lost = lost | ~converted.try_cast(have).eqNullSafe(c)
    message = F.lit(f"{table}.{name}: a value does not fit {want.simpleString()}")
    return F.when(c.isNotNull() & lost, F.raise_error(message)).otherwise(converted)


def conform_types(raw: DataFrame, name: str) -> DataFrame:
    """Declared column names and types of table ``name``; strings untouched."""
    schema = SCHEMAS[name]
    raw_schema = raw.schema
    return raw.select(*[_conform_column(raw_schema, f.name, f, name).alias(f.name) for f in schema.fields])


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Declared schema, and every empty string turned into NULL (batch or stream)."""
    schema = SCHEMAS[name]
    raw_schema = raw.schema
    return raw.select(
        *[_empty_to_null(_conform_column(raw_schema, f.name, f, name), f.dataType).alias(f.name) for f in schema.fields]
    )


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The extract conformed to its declared column names and types, strings untouched."""
    return conform_types(spark.read.parquet(table_path(location, name)), name)


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One conformed table: declared schema, and every empty string turned into NULL."""
    return conform(spark.read.parquet(table_path(location, name)), name)


def load_sources(spark: SparkSession, location: str, tables: tuple[str, ...] = TABLES) -> Sources:
    """Scan the raw extracts under ``location`` (one ``NAME.parquet`` each)."""
    return Sources(
        {name: (lambda n=name: load_table(spark, location, n)) for name in tables},
        raw={name: (lambda n=name: spark.read.parquet(table_path(location, n))) for name in tables},
    )


def _converted(spark: SparkSession, location: str, name: str) -> list[str]:
    """Columns whose stored type is not the declared one, so that their values have to be checked."""
    stored = spark.read.parquet(table_path(location, name)).schema
    return [f.name for f in SCHEMAS[name].fields if f.name in stored.fieldNames() and stored[f.name].dataType != f.dataType]


def _rows_read(columns: list[str]) -> Column:
    """Number of rows, having read every value of ``columns``; none has more values than there are rows."""
    rows = F.count(F.lit(1))
    return F.greatest(rows, *[F.count(c) for c in columns]) if columns else rows


def verify_types(spark: SparkSession, location: str) -> None:
    """Read every value that needs converting, so that one that does not fit stops a job before it writes.

    Files of the declared types are not read at all.
    """
    for name in TABLES:
        if columns := _converted(spark, location, name):
            read_raw(spark, location, name).agg(_rows_read(columns)).collect()


def load_report(spark: SparkSession, location: str) -> DataFrame:
    """Per table: rows read and the number of empty strings that became NULL.

    A value of any column that does not fit its declared type is an error.
    """
    parts = []
    for name in TABLES:
        schema = SCHEMAS[name]
        raw = read_raw(spark, location, name)
        empties = [_empty_count(F.col(f.name), f.dataType) for f in schema.fields]
        per_row = empties[0]
        for e in empties[1:]:
            per_row = per_row + e
        parts.append(
            raw.agg(
                _rows_read(_converted(spark, location, name)).alias("row_count"),
                F.coalesce(F.sum(per_row.cast("bigint")), F.lit(0).cast("bigint")).alias("empty_to_null"),
            ).select(F.lit(name).alias("table_name"), "row_count", "empty_to_null")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
