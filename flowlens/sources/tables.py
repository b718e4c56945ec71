"""Parquet readers with declared schemas.

Every reader passes its schema explicitly, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flowlens import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of one table below a data folder (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table by its known name from an explicit path."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class FlowTables:
    """Lazy handles on the input tables of one data folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.base_dir, name), name)
        return self._cache[name]

    @property
    def flows(self) -> DataFrame:
        return self._get("flows")

    @property
    def accounts(self) -> DataFrame:
        return self._get("accounts")

    @property
    def drop_reasons(self) -> DataFrame:
        return self._get("drop_reasons")

    @property
    def regions(self) -> DataFrame:
        return self._get("regions")

    @property
    def duty_requests(self) -> DataFrame:
        return self._get("duty_requests")

    @property
    def flow_exports(self) -> DataFrame:
        return self._get("flow_exports")


def load_tables(spark: SparkSession, base_dir: str) -> FlowTables:
    return FlowTables(spark, base_dir)
