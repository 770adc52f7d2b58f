"""Relational database access through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tableferry.errors import LoadError, SettingsError, TargetExists
from tableferry.operators.columns import cast_columns

# By default, JDBC drivers fetch either a few rows per round trip or the entire result set.
DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
RANGE_OPTIONS = {
    "partitioncolumn",
    "lowerbound",
    "upperbound",
    "splitpoints",
    "spreadcolumns",
}
# A large cluster's core count can exceed the database's connection limit.
DEFAULT_MAX_CONNECTIONS = 32
MIN_ROWS_PER_CONNECTION = 20_000
WRITE_ATTEMPTS = 3

# Error codes for a missing table or schema: the SQLSTATEs for MySQL/H2/Snowflake, PostgreSQL,
# Derby, DB2 and SQL Server, followed by Oracle's error message prefix.
MISSING_TABLE_STATES = {"42S02", "42S04", "42P01", "42X05", "42Y07", "42704", "S0002"}
MISSING_TABLE_PREFIX = "ORA-00942"


@dataclass(frozen=True)
class Database:
    """JDBC connection ``options`` (``url``, ``user``, ...) and the default database and schema.

    Options are passed through to Spark's JDBC source. Identifiers are sent verbatim, so quote
    any that are case-sensitive.
    """

    options: Mapping[str, str] = field(repr=False)
    database: str | None = None
    schema: str | None = None

    def __post_init__(self):
        if not self.option("url"):
            raise SettingsError("a database needs the option url")

    @property
    def url(self) -> str:
        return self.option("url")

    def option(self, name: str) -> str | None:
        return next(
            (v for key, v in self.options.items() if key.lower() == name.lower()), None
        )

    def connections(self, spark: SparkSession) -> int:
        """Return the maximum number of concurrent connections, using ``numPartitions`` if set."""
        default = min(spark.sparkContext.defaultParallelism, DEFAULT_MAX_CONNECTIONS)
        return int(self.option("numPartitions") or default)

    def qualify(self, table: str) -> str:
        """Return the fully qualified table name. Already qualified names are left unchanged."""
        if "." in table:
            return table
        return ".".join(filter(None, [self.database, self.schema, table]))

    def read(
        self, spark: SparkSession, relation: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table or parenthesized subquery, with one partition per predicate."""
        reader = spark.read.options(**self._spark_options(spark))
        return reader.jdbc(self.url, relation, predicates=list(predicates) or None)

    def find(self, spark: SparkSession, table: str) -> DataFrame | None:
        """Return the table as a DataFrame, or None if it does not exist. Other errors propagate."""
        try:
            return self.read(spark, self.qualify(table))
        except Py4JJavaError as error:
            if _is_missing_table_error(spark, error.java_exception):
                return None
            raise

    def writer(self, df: DataFrame, table: str, row_count: int) -> DataFrameWriter:
        """Return a JDBC writer that distributes ``df`` evenly across connections.

        The cost of the shuffle is negligible compared with the inserts.
        """
        spark = df.sparkSession
        if not self._zoneless_timestamps(spark):
            ntz_columns = [
                name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = cast_columns(df, dict.fromkeys(ntz_columns, "timestamp_ltz"))
        num_partitions = min(
            max(1, row_count // MIN_ROWS_PER_CONNECTION), self.connections(spark)
        )
        partitioned_df = df.repartition(num_partitions) if num_partitions > 1 else df
        writer = partitioned_df.write.format("jdbc").options(
            **self._spark_options(spark)
        )
        return writer.options(dbtable=self.qualify(table), numPartitions=num_partitions)

    def create_from(self, df: DataFrame, table: str, row_count: int) -> None:
        """Create a table containing each row of ``df`` exactly once, dropping it on failure.

        Tasks commit independently, so a task retried after committing inserts duplicates.
        A row count check detects this, and the table is then dropped and rewritten.
        """
        spark = df.sparkSession
        full_name = self.qualify(table)
        if self.find(spark, full_name) is not None:
            raise TargetExists(f"the table {full_name} exists already")
        for _ in range(WRITE_ATTEMPTS):
            count_matches = False
            try:
                self.writer(df, full_name, row_count).save()
                count_df = self.read(
                    spark, f"(SELECT COUNT(*) AS n FROM {full_name}) tally"
                )
                count_matches = count_df.first()[0] == row_count
            finally:
                if not count_matches and self.find(spark, full_name) is not None:
                    self.execute(spark, f"DROP TABLE {full_name}")
            if count_matches:
                return
        raise LoadError(f"retried tasks kept doubling rows on their way to {full_name}")

    def leading_key(self, spark: SparkSession, table: str) -> str | None:
        """Return the first primary key column, or None if the table has no primary key."""
        with closing(self._connect(spark)) as connection:
            metadata = connection.getMetaData()
            *qualifiers, name = (
                _normalize_identifier(metadata, part)
                for part in self.qualify(table).split(".")
            )
            schema = (
                qualifiers.pop()
                if qualifiers and metadata.supportsSchemasInDataManipulation()
                else None
            )
            key_columns = metadata.getPrimaryKeys(
                qualifiers.pop() if qualifiers else None, schema, name
            )
            while key_columns.next():
                if key_columns.getInt("KEY_SEQ") == 1:
                    return key_columns.getString("COLUMN_NAME")
        return None

    def quoted(self, spark: SparkSession, name: str) -> str:
        """Quote a column name using this database's JDBC dialect."""
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(name)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with self._transaction(spark) as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self, spark: SparkSession):
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            if name.lower() not in {"url", "driver"}:
                properties.setProperty(name, str(value))
        if class_name := self.option("driver"):
            # Only the context class loader can see JARs added with spark-submit --jars.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            return (
                loader.loadClass(class_name).newInstance().connect(self.url, properties)
            )
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _zoneless_timestamps(self, spark: SparkSession) -> bool:
        """Return whether TIMESTAMP columns map to TIMESTAMP_NTZ, which is unaffected by DST.

        Spark would shift the values by the JVM's offset, so the default is true only on a UTC JVM.
        """
        if prefer_ntz := self.option("preferTimestampNTZ"):
            return str(prefer_ntz).lower() == "true"
        return spark._jvm.java.time.ZoneId.systemDefault().normalized().getId() == "Z"

    def _spark_options(self, spark: SparkSession) -> dict[str, object]:
        overrides = {
            key: v
            for key, v in self.options.items()
            if key.lower() not in RANGE_OPTIONS
        }
        return {
            **DEFAULT_OPTIONS,
            "preferTimestampNTZ": self._zoneless_timestamps(spark),
            **overrides,
        }


def _normalize_identifier(metadata, identifier: str) -> str:
    """Unquote or case-fold an identifier to match how the database catalog stores it."""
    if identifier[0] in '"`[':
        return identifier[1:-1]
    if metadata.storesUpperCaseIdentifiers():
        return identifier.upper()
    return identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier


def _is_missing_table_error(spark: SparkSession, cause) -> bool:
    sql_exception = spark._jvm.java.lang.Class.forName("java.sql.SQLException")
    while cause is not None:
        if sql_exception.isInstance(cause):
            message_matches = (cause.getMessage() or "").startswith(
                MISSING_TABLE_PREFIX
            )
            return message_matches or cause.getSQLState() in MISSING_TABLE_STATES
        cause = cause.getCause()
    return False
