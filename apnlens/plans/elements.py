"""Network-element registry jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from apnlens.operators import elements
from apnlens.session import run_dir
from apnlens.sinks.committed import logged_keys, read_log, replace_table, write_once
from apnlens.sources.tables import read_table


REGISTRY_SCHEMA = (
    "net_name string, name string, city_name string, type_name string, neid bigint, ne_type string, "
    "ne_factory string, o_prefix string, last_file string, last_try timestamp, last_modified timestamp")
INCOMING_SCHEMA = (
    "net_name string, name string, city_name string, type_name string, neid bigint, ne_factory string, o_prefix string")
TAKEN_SCHEMA = "batch string"


def add_elements(rows: DataFrame, table: str) -> None:
    """Append a batch of rows to a registry or to a table of incoming elements."""
    write_once(rows, table, "r", uuid.uuid4().hex)


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    return read_log(spark, registry, "r", REGISTRY_SCHEMA)


def _waiting(spark: SparkSession, incoming: str) -> list[str]:
    """Batches of incoming elements that no registration has taken yet."""
    taken = {r["batch"] for r in read_log(spark, incoming, "t", TAKEN_SCHEMA).collect()}
    return [batch for batch in logged_keys(spark, incoming, "r") if batch not in taken]


def read_incoming(spark: SparkSession, incoming: str, batches: list[str] | None = None) -> DataFrame:
    """The elements that wait for registration (or those of ``batches``)."""
    wanted = _waiting(spark, incoming) if batches is None else batches
    return read_log(spark, incoming, "r", INCOMING_SCHEMA, wanted)


def register_new_elements(spark: SparkSession, registry: str, incoming: str) -> DataFrame:
    """Append the incoming elements whose id is NOT IN the registry, then empty the incoming table.

    Both tables are folders of batches (see ``add_elements``). An insert writes the new rows only.
    Just the batches it read count as emptied, and only after its rows are in the registry, so
    elements that arrive meanwhile wait for the next one. Returns the registry.
    """
    batches = _waiting(spark, incoming)
    known = read_registry(spark, registry)
    if batches:
        add_elements(elements.new_elements(known, read_incoming(spark, incoming, batches)), registry)
        write_once(spark.createDataFrame([(batch,) for batch in batches], TAKEN_SCHEMA), incoming, "t", uuid.uuid4().hex)
    return read_registry(spark, registry)


def element_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming elements whose id exists in the registry with other attributes."""
    return elements.attribute_conflicts(read_table(spark, tables_dir, "network_elements"),
                                        read_table(spark, tables_dir, "incoming_elements"))


def element_upsert_job(spark: SparkSession, tables_dir: str, registry_table: str | None = None) -> DataFrame:
    """Merge the incoming delivery into the registry and store the result as a new version
    of ``registry_table`` (a fresh table under the shared folder by default); returns it."""
    merged = elements.upsert_elements(read_table(spark, tables_dir, "network_elements"),
                                      read_table(spark, tables_dir, "incoming_elements"))
    version = replace_table(merged, registry_table or run_dir(spark, "element_registry"))
    return spark.read.parquet(version)
