"""The layers as SQL databases, so that analysts can write ``SELECT * FROM staging.orders_clientes``.

A table is a view of its current folders. A warehouse keeps an empty folder for each database under
which it was registered, and such a database names the warehouse in its comment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shopstrata.sources.files import FileStore


class Catalog:
    """Manages the session catalog databases that expose the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._files = FileStore(spark, root)

    def add_database(self, database: str) -> None:
        """Create a database for this warehouse, or reassign an existing one to it."""
        # Dropping a database deletes its location, so keep the location separate from the data.
        location = f"{self._root}/catalog/{database}"
        self._files.make_folder(location)
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
        )
        self._spark.sql(
            f"COMMENT ON DATABASE {_quote_identifier(database)} IS {_quote_literal(self._root)}"
        )

    def databases(self, layer: str) -> list[str]:
        """List the databases registered for a layer of this warehouse."""
        catalog = self._spark.catalog
        names = [
            name
            for name in self._files.names_in(f"{self._root}/catalog")
            if name.endswith(layer)
        ]
        existing = [
            name for name in names if catalog.databaseExists(_quote_identifier(name))
        ]
        return [
            name
            for name in existing
            if catalog.getDatabase(_quote_identifier(name)).description == self._root
        ]

    def show(
        self,
        database: str,
        name: str,
        schema: StructType,
        location: str,
        folders: Sequence[str],
    ) -> None:
        """Create or replace a view over the given ``folders`` under ``location`` in a single statement."""

        def build_column_sql(field: str, data_type: str) -> str:
            return f"CAST({_quote_identifier(field) if folders else 'NULL'} AS {data_type}) AS {_quote_identifier(field)}"

        columns = ", ".join(
            build_column_sql(field.name, field.dataType.simpleString())
            for field in schema
        )
        glob_pattern = (
            f"{{{','.join(folders)}}}" if len(folders) > 1 else "".join(folders)
        )
        source = (
            f"FROM parquet.{_quote_identifier(f'{location}/{glob_pattern}')}"
            if folders
            else "WHERE false"
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS SELECT {columns} {source}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", r"\'") + "'"
