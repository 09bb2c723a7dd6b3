"""Publishing tables to a warehouse: replace, append, create, per-run replace.

A :class:`Warehouse` is either a root folder holding versioned tables (see
:mod:`starmart.sinks.versions`) or a catalog database. Writes are synchronous and
errors propagate, so a failed write stops the job. In a folder warehouse, a failed
write also leaves every table as it was, and a set of tables changes as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sinks.versions import APPEND, OVERWRITE, TableFolder

RUN_DATE_COL = "run_date"


def write_mode_for(table_name: str) -> str:
    """Prefix rule: ``dim_`` tables are replaced, ``fact_`` tables appended, others replaced."""
    if table_name.startswith("fact_"):
        return APPEND
    return OVERWRITE


class Warehouse:
    """Where published tables live.

    Give ``root`` for a folder of versioned tables or ``database`` for catalog
    tables. ``fmt`` and ``options`` are passed to the writer.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root or database")
        self.spark = spark
        self.folder = TableFolder(spark, root, fmt, options) if root else None
        self.database = database
        self.fmt = fmt
        self.options = dict(options or {})

    def exists(self, name: str) -> bool:
        if self.folder:
            return name in self.folder.latest().tables
        return self.spark.catalog.tableExists(name, self.database)

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        """Write ``df`` to table ``name``; a missing target is created from ``df``'s schema."""
        if self.folder:
            self.folder.publish({name: df}, {name: mode})
        else:
            (df.write.mode(mode).format(self.fmt).options(**self.options)
             .saveAsTable(f"{self.database}.{name}"))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if self.folder:
            return self.folder.read(name, schema)
        return self.spark.table(f"{self.database}.{name}")

    def replace_runs(self, df: DataFrame, name: str, run_dates: Iterable[str],
                     run_col: str = RUN_DATE_COL) -> None:
        """Replace the rows of these run dates by ``df``, which has a text column ``run_col``.

        Other run dates are kept. Dates for which ``df`` has no rows are emptied.
        """
        run_dates = sorted(set(run_dates))
        if self.folder:
            self.folder.publish({name: df}, {name: APPEND}, by={name: run_col}, replaced={name: run_dates})
            return
        table = f"{self.database}.{name}"
        if not self.exists(name):
            (df.limit(0).write.format(self.fmt).options(**self.options)
             .partitionBy(run_col).saveAsTable(table))
        columns = [c for c in self.spark.table(table).columns if c != run_col]
        for date in run_dates:  # a named partition is also replaced where no row is left for it
            batch = df.where(F.col(run_col) == date).select(*(F.col(f"`{c}`") for c in columns))
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({run_col} = '{date}') "
                           "SELECT * FROM {batch}", batch=batch)

    def runs(self, name: str, run_col: str = RUN_DATE_COL) -> set[str]:
        """The run dates that a per-run table holds."""
        if not self.exists(name):
            return set()
        if self.folder:
            return {p["value"] for p in self.folder.latest().tables[name]["parts"]}
        return {str(r[0]) for r in self.read(name).select(run_col).distinct().collect()}


def sink_create(df: DataFrame, target: Warehouse, name: str) -> bool:
    """Create ``name`` from ``df`` if it does not exist; True when it was created."""
    if target.exists(name):
        return False
    target.write(df, name, "errorifexists")
    return True


def sink_publish(tables: Mapping[str, DataFrame], target: Warehouse,
                 publication: str | None = None) -> list[tuple[str, str]]:
    """Write a named set of tables by the prefix rule; returns ``(name, mode)`` per table.

    In a folder warehouse readers see all of the set or nothing of it, and a
    ``publication`` that was completed before is not repeated. Catalog tables are
    written one after another.
    """
    modes = {name: write_mode_for(name) for name in tables}
    if target.folder:
        target.folder.publish(tables, modes, publication)
    else:
        for name, df in tables.items():
            target.write(df, name, modes[name])
    return list(modes.items())


def sink_replace_run(df: DataFrame, target: Warehouse, name: str, run_date: str,
                     run_col: str = RUN_DATE_COL) -> None:
    """Write one run's rows, replacing earlier rows of the same run date.

    The table is split by a text column ``run_col`` and other run dates are kept.
    An empty batch still replaces its run date, so a rerun that finds no rows
    leaves no stale rows behind.
    """
    target.replace_runs(df.drop(run_col).withColumn(run_col, F.lit(run_date)), name, [run_date], run_col)


def read_runs(target: Warehouse, name: str, schema: StructType,
              run_col: str = RUN_DATE_COL) -> DataFrame:
    """Read a per-run table; ``run_col`` is read back as a string, not a date."""
    full = StructType(list(schema.fields) + [StructField(run_col, StringType(), True)])
    return target.read(name, schema=full)
