"""A JDBC warehouse for dashboards that read the indicators from a SQL database."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from airtally.sinks.warehouse import Table

# Spark's default string types (TEXT, CLOB) cannot be compared or indexed in some databases.
_TEXT_TYPE = "VARCHAR(255)"


@dataclass(frozen=True)
class JdbcWarehouse:
    """Report tables in the database at ``url``. The JDBC driver must be on the classpath.

    Intended for aggregates with unique rows and short strings, not for raw events.
    ``properties`` holds the user, the password and any other Spark JDBC options.
    Executors run batched, parameterized inserts over at most ``connections`` connections.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 10
    _prepared: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def append(self, table: Table, df: DataFrame) -> None:
        self._load(table, df, replace_by=())

    def replace(self, table: Table, df: DataFrame) -> None:
        if not table.replace_by:
            raise ValueError(f"table {table.name} can only be appended to")
        self._load(table, df, table.replace_by)

    def read(self, table: Table) -> DataFrame:
        return table.select(
            self.spark.read.jdbc(self.url, table.name, properties=dict(self.properties))
        )

    def create_view(self, name: str, table: Table, aliases: Mapping[str, str]) -> None:
        """Create a view that selects and aliases columns, creating the table if needed."""
        self._insert(table.name, self.spark.createDataFrame([], table.schema).limit(0))
        with self._transaction() as statement:
            quoted = _quote_identifiers(statement, [*aliases, *aliases.values()])
            select_list = ", ".join(
                f"{quoted[old]} AS {quoted[new]}" for old, new in aliases.items()
            )
            statement.executeUpdate(
                f"CREATE VIEW {name} AS SELECT {select_list} FROM {table.name}"
            )

    def _load(self, table: Table, df: DataFrame, replace_by: tuple[str, ...]) -> None:
        """Write to a staging table in parallel, then load the target in a single transaction.

        Readers never see a partial load. Report rows are unique, so ``DISTINCT`` removes only
        the duplicates from tasks that were retried after committing.
        """
        staging = f"{table.name}_{uuid.uuid4().hex[:12]}"
        df = table.select(df)
        if table.name not in self._prepared:
            self._prepare(table, df)
        self._insert(staging, df.limit(0))
        try:
            self._insert(staging, df)
            with self._transaction() as statement:
                quoted = _quote_identifiers(statement, df.columns)
                if replace_by:
                    join_condition = " AND ".join(
                        f"{staging}.{quoted[key]} = {table.name}.{quoted[key]}"
                        for key in replace_by
                    )
                    # The range predicate lets the database use the index instead of a full scan.
                    first_key = quoted[replace_by[0]]
                    low, high = (
                        f"(SELECT {agg}({first_key}) FROM {staging})"
                        for agg in ("MIN", "MAX")
                    )
                    statement.executeUpdate(
                        f"DELETE FROM {table.name} WHERE {first_key} >= {low} AND {first_key} <= {high} "
                        f"AND EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})"
                    )
                columns = ", ".join(quoted.values())
                statement.executeUpdate(
                    f"INSERT INTO {table.name} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
                )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging}")

    def _prepare(self, table: Table, df: DataFrame) -> None:
        """Create the table and an index on its ``replace_by`` columns if they do not exist."""
        self._insert(table.name, df.limit(0))
        index_name = f"{table.name}_key"
        with self._transaction() as statement:
            if table.replace_by and index_name.lower() not in _index_names(
                statement, table.name
            ):
                keys = ", ".join(
                    _quote_identifiers(statement, table.replace_by).values()
                )
                statement.executeUpdate(
                    f"CREATE INDEX {index_name} ON {table.name} ({keys})"
                )
        self._prepared.add(table.name)

    def _insert(self, table_name: str, df: DataFrame) -> None:
        string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
        options = {"numPartitions": str(self.connections), **self.properties}
        if string_cols:
            options["createTableColumnTypes"] = ", ".join(
                f"{c} {_TEXT_TYPE}" for c in string_cols
            )
        df.write.jdbc(self.url, table_name, mode="append", properties=options)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _index_names(statement: JavaObject, table_name: str) -> set[str]:
    connection = statement.getConnection()
    names = set()
    metadata = connection.getMetaData()
    identifier = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    with closing(
        metadata.getIndexInfo(connection.getCatalog(), None, identifier, False, True)
    ) as rows:
        while rows.next():
            names.add((rows.getString("INDEX_NAME") or "").lower())
    return names


def _quote_identifiers(statement: JavaObject, names: Iterable[str]) -> dict[str, str]:
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return {name: f"{quote}{name}{quote}" for name in names}
