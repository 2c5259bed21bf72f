"""Warehouses that hold the dimension and fact tables.

Three interchangeable back ends share one small interface:

* ``table(name)`` reads a stored table whole;
* ``query(sql)`` has the warehouse evaluate a SELECT and reads its result;
* ``overwrite(df, name)`` replaces a table, schema and rows.

``ParquetWarehouse`` keeps each table as a Parquet directory on shared
storage, ``CatalogWarehouse`` uses the Spark catalog, and ``JdbcWarehouse``
talks to a relational warehouse.  Writes are parallel by default; a single
writer is only used when asked for (``compact=1``).
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from starload.session import STORED_PARQUET, path_exists
from starload.sources.jdbc import read_jdbc, read_jdbc_query, write_jdbc


class SelfOverwriteError(ValueError):
    """The table being replaced is also an input of the query that replaces it."""


def _path_part(uri: str) -> str:
    """The path of a file URI or plain path, with repeated leading slashes folded."""
    path = urlparse(uri).path if "://" in uri or uri.startswith("file:") else uri
    return "/" + path.lstrip("/")


def _compact(df: DataFrame, compact: int | None) -> DataFrame:
    return df if compact is None else df.coalesce(compact)


class ParquetWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def register(self, name: str, view: str | None = None) -> DataFrame:
        df = self.table(name)
        df.createOrReplaceTempView(view or name)
        return df

    def query(self, sql: str, tables: list[str]) -> DataFrame:
        for t in tables:
            self.register(t)
        return self.spark.sql(sql)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name) + "/_SUCCESS")

    def overwrite(self, df: DataFrame, name: str, compact: int | None = None) -> None:
        target = self.path(name)
        inside = _path_part(target).rstrip("/") + "/"
        if any(_path_part(f).startswith(inside) for f in df.inputFiles()):
            raise SelfOverwriteError(f"{name} cannot be rebuilt from itself")
        _compact(df, compact).write.options(**STORED_PARQUET).mode("overwrite").parquet(target)


class CatalogWarehouse:
    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def query(self, sql: str, tables: list[str] | None = None) -> DataFrame:
        return self.spark.sql(sql)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def overwrite(self, df: DataFrame, name: str, compact: int | None = None) -> None:
        q = self._qualified(name)
        if self.exists(name):
            own = set(self.spark.table(q).inputFiles())
            if own & set(df.inputFiles()):
                raise SelfOverwriteError(f"{name} cannot be rebuilt from itself")
        _compact(df, compact).write.mode("overwrite").saveAsTable(q)


def _has_nested(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]


def tables_read(df: DataFrame) -> dict[str, set[str]]:
    """Lower-case names of the database tables that ``df`` reads, each with the URLs it is read from."""
    found: dict[str, set[str]] = {}
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if "JDBCRelation(" in leaf.toString():
            options = leaf.relation().jdbcOptions()
            # A query text names its tables among other words, which do no harm here.
            for word in re.findall(r"[\w.$]+", options.tableOrQuery()):
                found.setdefault(word.lower(), set()).add(options.url())
    return found


def table_exists(connection, name: str) -> bool:
    """Whether a database has the table, under the letter case that it stores unquoted names in."""
    about = connection.getMetaData()
    fold = str.upper if about.storesUpperCaseIdentifiers() else str.lower if about.storesLowerCaseIdentifiers() else str
    schema, _, table = name.rpartition(".")
    return about.getTables(None, fold(schema) or None, fold(table), None).next()


class JdbcWarehouse:
    """A relational warehouse reached over JDBC.

    Credentials travel as connection properties, never inside the URL, and
    are not shown by ``repr``.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 read_partitions: int = 4):
        self.spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self.read_partitions = read_partitions

    def __repr__(self) -> str:
        return f"JdbcWarehouse(url={self.url.split(';')[0]!r})"

    def table(self, name: str, partition_column: str | None = None) -> DataFrame:
        return read_jdbc(self.spark, self.url, name, partition_column,
                         self.read_partitions, properties=self._properties)

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        return read_jdbc_query(self.spark, self.url, sql, partition_column,
                               self.read_partitions, properties=self._properties)

    @contextmanager
    def transaction(self):
        """A database connection whose statements all take effect at the end, or none of them."""
        jvm = self.spark.sparkContext._jvm
        options = {"url": self.url, "dbtable": "unused", **self._properties}
        settings = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap(options))
        connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(settings).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def exists(self, name: str) -> bool:
        with self.transaction() as connection:
            return table_exists(connection, name)

    def overwrite(self, df: DataFrame, name: str, compact: int | None = None,
                  column_types: str | None = None) -> None:
        if self.url in tables_read(df).get(name.lower(), ()):
            raise SelfOverwriteError(f"{name} cannot be rebuilt from itself")
        nested = _has_nested(df.schema)
        if nested:
            raise TypeError(f"JDBC tables cannot hold nested columns: {nested}")
        write_jdbc(_compact(df, compact), self.url, name, "overwrite", self._properties, column_types)


class JdbcRelease:
    """New versions of a relational warehouse's tables that take effect together.

    Each table is written beside the stored one, and tables built later read
    the new version.  ``publish`` then puts all of them in the place of the old
    ones in one transaction, so readers see either the old star or the new one.
    A release that fails before that leaves the stored tables as they were.
    """

    SUFFIX = "_NEXT"

    def __init__(self, warehouse: JdbcWarehouse):
        self.warehouse = warehouse
        self.built: list[str] = []

    def _stored_as(self, name: str) -> str:
        return name + self.SUFFIX if name in self.built else name

    def table(self, name: str, partition_column: str | None = None) -> DataFrame:
        return self.warehouse.table(self._stored_as(name), partition_column)

    def exists(self, name: str) -> bool:
        return name in self.built or self.warehouse.exists(name)

    def overwrite(self, df: DataFrame, name: str, compact: int | None = None) -> None:
        read = tables_read(df)
        if self.warehouse.url in read.get(name.lower(), ()) or self.warehouse.url in read.get((name + self.SUFFIX).lower(), ()):
            raise SelfOverwriteError(f"{name} cannot be rebuilt from itself")
        self.warehouse.overwrite(df, name + self.SUFFIX, compact)
        self.built.append(name)

    def publish(self) -> None:
        rename = "RENAME TABLE {} TO {}" if ":derby:" in self.warehouse.url else "ALTER TABLE {} RENAME TO {}"
        with self.warehouse.transaction() as connection:
            statement = connection.createStatement()
            for name in self.built:
                if table_exists(connection, name):
                    statement.executeUpdate(f"DROP TABLE {name}")
                statement.executeUpdate(rename.format(name + self.SUFFIX, name.rpartition(".")[2]))
        self.built = []
