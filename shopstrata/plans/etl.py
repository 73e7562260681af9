"""End-to-end ETL pipeline, from landing CSV files through the raw and staging layers to the marts."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from shopstrata.functions.collation import apply_collation
from shopstrata.operators.frames import row_counts
from shopstrata.plans.marts import MARTS, Mart, publish, with_monthly_orders
from shopstrata.plans.raw import load_files, build_load_report, load_target_table
from shopstrata.plans.regions import REGIONAL_INPUTS, REGIONAL_MARTS, summarize_regions
from shopstrata.plans.staging import ORDERS_TABLE, STAGING_TABLES, stage
from shopstrata.session import run_concurrently
from shopstrata.sources.files import FileStore
from shopstrata.sources.schemas import EXPORTS, LINE_EXPORTS, STATE_REGIONS, TableSpec
from shopstrata.sources.tables import raw_table
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_ORDER = ("raw", "staging", "mart")


@dataclass(frozen=True)
class WarehouseBuild:
    """A warehouse build from a ``landing`` directory with one subdirectory per dataset.

    ``locations`` overrides the file or directory path of individual datasets. Every published table is
    labelled with ``run_id``. Reusing the ID of an interrupted build resumes it, skipping completed
    tables; a new ID rebuilds everything. If ``collation`` is set, staging and marts use it for string
    comparisons instead of exact matching. If the ``state_regions`` lookup is present, it is loaded
    like any other export and the regional marts are published as well.
    """

    warehouse: Warehouse
    landing: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    locations: Mapping[str, str] = field(default_factory=dict)
    collation: str | None = None

    def run(self, layers: Sequence[str] = BUILD_ORDER) -> DataFrame:
        """Build ``layers`` in dependency order and return the row counts of their tables."""
        if unknown_layers := set(layers) - set(BUILD_ORDER):
            raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
        log.info("build %s of %s", self.run_id, self.warehouse.root)
        tables: list[str] = []
        for layer in sorted(set(layers), key=BUILD_ORDER.index):
            steps = self._steps(layer)
            self._finish(steps)
            tables += steps
        counts = row_counts({table: self.warehouse.read(table) for table in tables})
        name_parts = split("tabela", r"\.")
        return counts.select(
            name_parts[0].alias("layer"), name_parts[1].alias("tabela"), "total"
        )

    def load_line_exports(self) -> DataFrame:
        """Load only the eight line-delimited datasets, and report file, row and reject counts."""
        self._finish(self._raw_steps(LINE_EXPORTS))
        return build_load_report(self.warehouse)

    def run_regional(self) -> DataFrame:
        """Build only the regional marts and their upstream tables, and return a summary per macro-region."""
        self._finish(self._raw_steps(REGIONAL_INPUTS))
        self._finish(self._staging_steps([ORDERS_TABLE]))
        self._finish(self._mart_steps(REGIONAL_MARTS))
        return summarize_regions(self.warehouse)

    def _steps(self, layer: str) -> dict[str, partial]:
        if layer == "raw":
            lookup_path = self._location(STATE_REGIONS)
            lookup_exists = FileStore(self.warehouse.spark, lookup_path).exists(
                lookup_path
            )
            return self._raw_steps(
                (*EXPORTS, STATE_REGIONS) if lookup_exists else EXPORTS
            )
        if layer == "staging":
            return self._staging_steps(STAGING_TABLES)
        return self._mart_steps(
            MARTS + REGIONAL_MARTS
            if self.warehouse.version(raw_table(STATE_REGIONS))
            else MARTS
        )

    def _finish(self, steps: Mapping[str, Callable[..., DataFrame]]) -> None:
        pending = [table for table in steps if not self._is_finished(table)]
        log.info("building %s", ", ".join(pending) or "nothing")
        run_concurrently(
            self.warehouse.spark, lambda table: steps[table](label=self.run_id), pending
        )

    def _is_finished(self, table: str) -> bool:
        version = self.warehouse.version(table)
        return version is not None and version.label == self.run_id

    def _location(self, spec: TableSpec) -> str:
        # A dataset may be absent, but the configured path must exist so a typo cannot empty the raw layer.
        configured_path = self.locations.get(spec.name, self.landing)
        FileStore(self.warehouse.spark, configured_path).require(configured_path)
        return self.locations.get(spec.name, f"{self.landing}/{spec.name}")

    def _raw(self, spec: TableSpec) -> DataFrame:
        return apply_collation(self.warehouse.read(raw_table(spec)), self.collation)

    def _raw_steps(self, specs: Iterable[TableSpec]) -> dict[str, partial]:
        return {
            load_target_table(spec): partial(
                load_files, self.warehouse, spec, self._location(spec)
            )
            for spec in specs
        }

    def _staging_steps(self, tables: Iterable[str]) -> dict[str, partial]:
        return {
            table: partial(stage, self.warehouse, table, self._raw) for table in tables
        }

    def _mart_steps(self, marts: Iterable[Mart]) -> dict[str, partial]:
        reader = with_monthly_orders(self.warehouse, self._raw)
        return {
            mart.table: partial(publish, self.warehouse, mart, reader) for mart in marts
        }


def build_warehouse(spark: SparkSession, landing: str, target: str) -> dict[str, int]:
    """Build all layers at ``target`` from the files in ``landing``, and return each table's row count."""
    counts = WarehouseBuild(Warehouse(spark, target), landing).run()
    report = {f"{layer}.{table}": total for layer, table, total in counts.collect()}
    log.info("stored rows: %s", report)
    return report
