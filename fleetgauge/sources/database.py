"""JDBC access to the relational database that serves the dashboards."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from fleetgauge import policy
from fleetgauge.sources.schemas import Schema

URL_SETTING = "spark.fleetgauge.database.url"

DEFAULT_CONNECTIONS = 8

_INSERT_ATTEMPTS = 3
_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}


@dataclass(frozen=True)
class Relation:
    """A database table definition: schema, primary key, NOT NULL columns and indexed columns."""

    name: str
    schema: Schema
    key: str
    required: Sequence[str] = ()
    indexed: Sequence[str] = ()


class Database:
    """Reads and writes rows on the executors, using at most ``max_connections`` at a time."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections
        self._quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier

    def create(self, relation: Relation) -> None:
        """Create the table with its constraints and indexes if it does not exist."""
        if self._exists(relation):
            return
        column_defs = [self._column(relation, name) for name in relation.schema]
        self.execute(
            f"CREATE TABLE {relation.name}"
            f" ({', '.join(column_defs)}, PRIMARY KEY ({self._quoted(relation.key)}))",
            *[
                f"CREATE INDEX {relation.name}_{name} ON {relation.name} ({self._quoted(name)})"
                for name in relation.indexed
            ],
        )

    def read(self, relation: Relation) -> DataFrame:
        """Read the table, partitioning the read by key range if the primary key is a bigint."""
        reader = self._spark.read.format("jdbc").options(**self._options(relation))
        if relation.schema[relation.key] == "bigint":
            min_key, max_key = self.key_range(relation)
            reader = reader.options(
                partitionColumn=relation.key, lowerBound=min_key, upperBound=max_key
            )
        return reader.load().selectExpr(*relation.schema)

    def key_range(self, relation: Relation) -> tuple[int, int]:
        """Return the min and max of a numeric primary key, or ``(0, 0)`` for an empty table."""
        key = self._quoted(relation.key)
        with closing(self._connect()) as connection:
            query = f"SELECT MIN({key}), MAX({key}) FROM {relation.name}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1), result.getLong(2)

    def insert(
        self, relation: Relation, df: DataFrame, predicate: Column | str = "true"
    ) -> None:
        """Insert rows with new primary keys. ``predicate`` limits which existing rows are checked.

        Each task commits independently. If an executor is lost just after a commit, the retried
        task violates the primary key, and the next attempt inserts the remaining rows.
        """
        for attempts_left in reversed(range(_INSERT_ATTEMPTS)):
            new_df = df.join(
                self.read(relation).filter(predicate), relation.key, "left_anti"
            )
            insert_df = new_df.select(*relation.schema).repartition(
                self._connections, relation.key
            )
            writer = insert_df.sortWithinPartitions(relation.key).write.format("jdbc")
            try:
                writer.options(**self._options(relation)).save(mode="append")
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def replace_rows(self, relation: Relation, df: DataFrame) -> None:
        """Overwrite the table's rows in one transaction, preserving its keys and constraints."""
        staging = replace(
            relation, name=f"{relation.name}_{uuid.uuid4().hex[:12]}", indexed=()
        )
        columns = ", ".join(map(self._quoted, relation.schema))
        self.create(staging)
        try:
            self.insert(staging, df)
            self.execute(
                f"DELETE FROM {relation.name}",
                f"INSERT INTO {relation.name} ({columns}) SELECT {columns} FROM {staging.name}",
            )
        finally:
            self.execute(f"DROP TABLE {staging.name}")

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _connect(self) -> JavaObject:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        return jvm.java.sql.DriverManager.getConnection(self._url, properties)

    def _exists(self, relation: Relation) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                relation.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else relation.name
            )
            with closing(
                metadata.getTables(connection.getCatalog(), None, name, None)
            ) as tables:
                return tables.next()

    def _column(self, relation: Relation, name: str) -> str:
        required = name == relation.key or name in relation.required
        sql_type = _SQL_TYPES.get(
            relation.schema[name], f"VARCHAR({policy.MAX_TEXT_LENGTH})"
        )
        if relation.schema[name] == "string" and self._url.startswith("jdbc:derby"):
            # Derby counts UTF-16 code units, and only accepts Spark's null strings in a CLOB.
            sql_type = (
                f"{'VARCHAR' if required else 'CLOB'}({2 * policy.MAX_TEXT_LENGTH})"
            )
        return f"{self._quoted(name)} {sql_type}{' NOT NULL' if required else ''}"

    def _options(self, relation: Relation) -> dict[str, str | int]:
        return {
            **self._properties,
            "url": self._url,
            "dbtable": relation.name,
            "numPartitions": self._connections,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }


def from_settings(spark: SparkSession) -> Database | None:
    """Return the database at ``URL_SETTING``, if set, using its ``user`` and ``password`` keys."""
    if not (url := spark.conf.get(URL_SETTING, None)):
        return None
    prefix = URL_SETTING.removesuffix("url")
    credentials = {
        name: spark.conf.get(prefix + name, None) for name in ("user", "password")
    }
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


@contextmanager
def configured_or_temporary(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary in-memory Derby database.

    Embedded Derby needs no server, but remote executors cannot reach it, so it requires local mode.
    """
    if database := from_settings(spark):
        yield database
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as exc:
            # Derby reports a successful drop as this connection error.
            if exc.java_exception.getSQLState() != "08006":
                raise
