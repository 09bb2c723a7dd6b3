"""Table sources: discovery and reading with declared schemas.

A source is anything that can list its tables and read one of them as a
lazy DataFrame: a folder of Parquet tables, a JDBC database or a catalog
database. Connection settings always come from the caller.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import OPTIONAL_SOURCE_DDL, SOURCE_DDL, declared, source_schema
from starmart.sources.ranges import balanced_ranges


class TableSource:
    """Interface of a table source."""

    spark: SparkSession

    def list_tables(self) -> list[str]:
        raise NotImplementedError

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError


class ParquetFolderSource(TableSource):
    """A folder holding one Parquet table per ``<name>.parquet`` file or folder.

    ``tables`` limits discovery to a known set of names (the folder may hold
    other data).
    """

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[str] | None = None,
                 suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.tables = list(tables) if tables is not None else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def list_tables(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        names = []
        for status in fs.listStatus(root):
            base = status.getPath().getName()
            if base.endswith(self.suffix) and not base.startswith(("_", ".")):
                names.append(base[: len(base) - len(self.suffix)])
        if self.tables is not None:
            wanted = set(self.tables)
            names = [n for n in names if n in wanted]
        return sorted(names)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class JdbcSource(TableSource):
    """A database reached over JDBC.

    Tables are listed with ``list_query`` (one column of names), which
    defaults to the standard ``information_schema.tables``. Large tables are
    read in up to ``num_partitions`` parallel ranges of ``partition_column`` that
    hold similar numbers of rows; a table without that column is read in one task.
    Timestamps without zone are read as ``TIMESTAMP_NTZ``.

    A live database changes between two reads. To read every table and range as of
    one moment, pass a query that selects a table's rows as they were then, such as
    ``as_of="SELECT * FROM {table} FOR SYSTEM_TIME AS OF TIMESTAMP '2024-01-16 06:00:00'"``
    where tables keep their history.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 list_query: str | None = None, schema: str | None = None,
                 partition_column: str = "id", num_partitions: int = 16,
                 as_of: str | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        self.list_query = list_query or (
            "SELECT table_name FROM information_schema.tables"
            + (f" WHERE table_schema = '{schema}'" if schema else "")
        )
        self.partition_column = partition_column
        self.num_partitions = num_partitions
        self.as_of = as_of

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        r = r.option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def _qualified(self, name: str) -> str:
        table = f"{self.schema}.{name}" if self.schema else name
        return f"({self.as_of.format(table=table)}) as_of" if self.as_of else table

    def list_tables(self) -> list[str]:
        rows = self._reader().option("query", self.list_query).load().collect()
        return sorted(str(r[0]) for r in rows)

    def read(self, name: str) -> DataFrame:
        table = self._qualified(name)
        whole = self._reader().option("dbtable", table).load()
        pc = next((c for c in whole.columns if c.lower() == self.partition_column.lower()), None)
        if self.num_partitions <= 1 or pc is None:
            return whole
        dialects = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        quoted = dialects.get(self.url).quoteIdentifier(pc)

        def rows(query: str) -> list:
            return self._reader().option("query", query).load().collect()

        def histogram(low: int, high: int, width: int) -> list[tuple[int, int, int]]:
            step = f"{quoted} - MOD({quoted} - ({low}), {width})"
            found = rows(f"SELECT COUNT(*) AS n, MIN(i) AS lo, MAX(i) AS hi FROM (SELECT {quoted} AS i, {step} AS s "
                         f"FROM {table} WHERE {quoted} BETWEEN {low} AND {high}) steps GROUP BY s")
            return [tuple(map(int, r)) for r in found]

        least, greatest = rows(f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")[0]
        if least is None:
            return whole
        ranges = balanced_ranges(histogram, int(least), int(greatest), self.num_partitions)
        # The ends stay open for rows that are added between the counts and the reads.
        borders = [first for first, _ in ranges[1:]]
        ranges = zip([None, *borders], [*borders, None])
        predicates = [" AND ".join([f"{quoted} >= {a}"] * (a is not None) + [f"{quoted} < {b}"] * (b is not None)) or "1 = 1"
                      for a, b in ranges]
        predicates[0] = f"({predicates[0]}) OR {quoted} IS NULL"
        reader = self.spark.read.option("preferTimestampNTZ", "true")
        return reader.jdbc(self.url, table, predicates=predicates, properties=self.properties)


class CatalogSource(TableSource):
    """Tables of one catalog database."""

    def __init__(self, spark: SparkSession, database: str = "default"):
        self.spark = spark
        self.database = database

    def list_tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database)
                      if not t.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def app_source(spark: SparkSession, root: str) -> ParquetFolderSource:
    """The operational tables of the app, stored as Parquet under ``root``."""
    return ParquetFolderSource(spark, root, tables=[*SOURCE_DDL, *OPTIONAL_SOURCE_DDL])


def schema_report(found: StructType | None, declared: StructType | None) -> list[tuple]:
    """Compare a table's found columns with its declared columns.

    Returns ``(column_name, declared_type, found_type, status)`` tuples where
    status is 'ok', 'missing', 'mismatch' or 'extra'. Names compare exactly.
    """
    found_types = {f.name: f.dataType.simpleString() for f in (found.fields if found else [])}
    declared_types = {f.name: f.dataType.simpleString()
                      for f in (declared.fields if declared else [])}
    out = []
    for name, dtype in declared_types.items():
        got = found_types.get(name)
        status = "missing" if got is None else ("ok" if got == dtype else "mismatch")
        out.append((name, dtype, got, status))
    for name, got in found_types.items():
        if name not in declared_types:
            out.append((name, None, got, "extra"))
    return out


class SchemaError(ValueError):
    """A source table lacks a declared column or has it with another type."""


def check_schema(name: str, df: DataFrame, schema: StructType | None = None) -> None:
    """Raise :class:`SchemaError` when a declared column is missing or mistyped."""
    schema = schema or source_schema(name)
    bad = [r for r in schema_report(df.schema, schema) if r[3] in ("missing", "mismatch")]
    if bad:
        detail = ", ".join(f"{c} ({s}: declared {d}, found {f})" for c, d, f, s in bad)
        raise SchemaError(f"table {name}: {detail}")


def scan_table(source: TableSource, name: str, declared_schema: StructType | None = None,
               check: bool = True) -> DataFrame:
    """Read one table with its declared columns, in declared order.

    Extra source columns are tolerated and not selected; a declared column
    that is missing or mistyped raises before any job runs.
    """
    df = source.read(name)
    schema = declared_schema or (source_schema(name) if declared(name) else None)
    if schema is None:
        return df
    if check:
        check_schema(name, df, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])

