"""The star for a relational database, as far as that can be tested without one."""

from contextlib import contextmanager

import pytest

from helpers import assert_same, data_dir, duck
from starload.operators.transforms import sql_transform
from starload.plans import mart, star
from starload.sources.warehouse import JdbcRelease, JdbcWarehouse, SelfOverwriteError, table_exists, tables_read
from starload.tables import RawTables

URL = "jdbc:postgresql://nowhere/none"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fact_from_query_text_links_to_the_star(spark, name):
    ws = mart.Workspace.fresh(spark, "query-text")
    mart.stage_all(spark, RawTables(spark, data_dir(name)), ws, mart.resolve_load_date("2024-06-01"))
    for targets in (star.DEFAULT_TARGET_ORDER, ["RTL_TXN_FACT"]):   # the second against the REGIS_DIM of the first
        star.build_targets(spark, star.database_targets(), ws.staging_root, ws.warehouse, targets)
        assert_same(star.linked_facts(ws.warehouse), duck(data_dir(name)), star.LINKED_FACTS_SQL)


def test_query_text_sees_its_named_inputs_only(spark):
    spark.range(3).createOrReplaceTempView("OL")
    spark.range(4).createOrReplaceTempView("other")
    assert sql_transform(spark, {"OL": spark.range(5)}, "SELECT * FROM OL").count() == 5
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        sql_transform(spark, {"SB": spark.range(5)}, "SELECT * FROM SB JOIN other USING (id)")
    assert spark.table("OL").count() == 3 and spark.table("other").count() == 4
    for name in ("OL", "other"):
        spark.catalog.dropTempView(name)


def database_frame(spark, table):
    """A DataFrame over a database table that is never connected to."""
    jvm = spark.sparkContext._jvm
    jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
    options = jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap({"url": URL, "dbtable": table, "driver": "java.lang.String"}))
    schema = spark.range(1)._jdf.schema()
    parts = spark.sparkContext._gateway.new_array(jvm.org.apache.spark.Partition, 0)
    relation = jdbc.JDBCRelation(schema, parts, options, jvm.PythonUtils.toScalaMap({}), spark._jsparkSession)
    return type(spark.range(1))(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def test_a_table_is_not_rebuilt_from_itself(spark):
    for source in ("REGIS_DIM", "(SELECT id FROM regis_dim WHERE id > 0) q"):
        frame = database_frame(spark, source).filter("id > 1").join(spark.range(3), "id")
        assert tables_read(frame)["regis_dim"] == {URL}
        for warehouse in (JdbcWarehouse(spark, URL), JdbcRelease(JdbcWarehouse(spark, URL))):
            with pytest.raises(SelfOverwriteError):
                warehouse.overwrite(frame, "REGIS_DIM")
    assert tables_read(spark.range(3)) == {}


class Connection:
    """A database's answers made up for the test: it has the table OLD and notes what it is told."""

    def __init__(self, fail_on="never"):
        self.said, self.fail_on = [], fail_on

    def getMetaData(self):
        return self

    def storesUpperCaseIdentifiers(self):
        return False

    def storesLowerCaseIdentifiers(self):
        return True

    def getTables(self, catalog, schema, table, kinds):
        return iter_once(table == "old")

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        if self.fail_on in sql:
            raise RuntimeError(sql)
        self.said.append(sql)


def iter_once(found):
    return type("Rows", (), {"next": staticmethod(lambda: found)})


class Recorder(JdbcWarehouse):
    """A warehouse whose writes and transactions are only noted down."""

    def __init__(self, spark, connection):
        super().__init__(spark, URL)
        self.connection, self.written, self.outcome = connection, [], None

    def overwrite(self, df, name, compact=None):
        self.written.append(name)

    @contextmanager
    def transaction(self):
        try:
            yield self.connection
            self.outcome = "committed"
        except RuntimeError:
            self.outcome = "rolled back"
            raise


def test_a_release_replaces_all_tables_in_one_transaction(spark):
    warehouse = Recorder(spark, Connection())
    release = JdbcRelease(warehouse)
    release.overwrite(spark.range(1), "OLD")
    release.overwrite(spark.range(1), "FRESH")
    assert warehouse.written == ["OLD_NEXT", "FRESH_NEXT"] and not warehouse.connection.said
    assert release.exists("FRESH") and not warehouse.exists("FRESH") and table_exists(warehouse.connection, "OLD")
    release.publish()
    assert warehouse.outcome == "committed" and warehouse.connection.said == [
        "DROP TABLE OLD", "ALTER TABLE OLD_NEXT RENAME TO OLD", "ALTER TABLE FRESH_NEXT RENAME TO FRESH"]


def test_a_failed_release_is_rolled_back(spark):
    warehouse = Recorder(spark, Connection(fail_on="FRESH_NEXT"))
    release = JdbcRelease(warehouse)
    for name in ("OLD", "FRESH"):
        release.overwrite(spark.range(1), name)
    with pytest.raises(RuntimeError):
        release.publish()
    assert warehouse.outcome == "rolled back"


def test_connections_are_opened_with_the_warehouse_settings(spark):
    # No such driver is installed, so Spark refuses before it connects anywhere.
    warehouse = JdbcWarehouse(spark, URL, {"driver": "none.such.Driver", "user": "reader"})
    with pytest.raises(Exception, match="none.such.Driver"):
        warehouse.exists("REGIS_DIM")
