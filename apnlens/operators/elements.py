"""The network-element registry and deliveries of new elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "neid"
# Attributes a delivery carries, in registry order.
DELIVERED = ("net_name", "name", "city_name", "type_name", "ne_factory", "o_prefix")
REGISTRY_COLUMNS = ("net_name", "name", "city_name", "type_name", "neid", "ne_type",
                    "ne_factory", "o_prefix", "last_file", "last_try", "last_modified")


def new_elements(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose id is NOT IN the registry ids, with SQL's null rules.

    One null registry id blocks every insert; a null incoming id passes only when the
    registry is empty; repeated new ids all pass. Planned as a hash anti join on distinct ids
    plus two existence checks, never as a nested-loop null-aware join. Missing registry
    columns are null.
    """
    ids = registry.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    registry_has_null = registry.where(F.col(KEY).isNull()).exists()
    registry_empty = ~registry.exists()
    fresh = (incoming.join(ids, KEY, "left_anti")
             .where(~registry_has_null & (F.col(KEY).isNotNull() | registry_empty)))
    return conform_to_registry(fresh, registry)


def conform_to_registry(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """``rows`` in the registry's column order and types; absent columns are null."""
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in registry.schema.fields])


def attribute_conflicts(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose non-null id exists in the registry with other attributes."""
    inc = incoming.where(F.col(KEY).isNotNull()).alias("i")
    reg = registry.where(F.col(KEY).isNotNull()).alias("r")
    pairs = inc.join(reg, F.col("i." + KEY) == F.col("r." + KEY))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("i." + c).eqNullSafe(F.col("r." + c)), F.lit(c)) for c in DELIVERED]))
    return (pairs.select(F.col("i." + KEY).alias(KEY), differing.alias("differing"),
                         F.col("i.name").alias("incoming_name"),
                         F.col("r.name").alias("registry_name"))
            .where(F.size("differing") > 0))


def upsert_elements(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a delivery into the registry by id.

    Known ids take the delivered attributes (a null delivered value keeps the registry's);
    unknown ids are inserted with the registry-only columns null. Incoming rows without an id
    cannot be keyed and are left out. When a delivery repeats an id, the greatest attribute
    tuple wins, so the merge is deterministic and re-running it changes nothing.
    """
    delivered = (incoming.where(F.col(KEY).isNotNull())
                 .groupBy(KEY)
                 .agg(F.max(F.struct(*DELIVERED)).alias("d"))
                 .select(KEY, *[F.col("d." + c).alias(c) for c in DELIVERED])
                 .alias("n"))
    reg = registry.alias("r")
    merged = reg.join(delivered, F.col("r." + KEY).eqNullSafe(F.col("n." + KEY)), "full")
    cols = []
    for field in registry.schema.fields:
        c = field.name
        if c == KEY:
            value = F.coalesce(F.col("r." + KEY), F.col("n." + KEY))
        elif c in DELIVERED:
            value = F.coalesce(F.col("n." + c), F.col("r." + c))
        else:
            value = F.col("r." + c)
        cols.append(value.cast(field.dataType).alias(c))
    return merged.select(*cols)
