"""A star schema over silver for BI tools: a fact table and dimensions with stable surrogate keys.

A dimension has one row for every attribute combination ever loaded. Dimensions are append-only,
so an interrupted load cannot lose rows or reassign keys and is safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.joins import join_on
from spendlens.operators.running_totals import running_totals
from spendlens.plans.stages import SILVER, Counts, log_stage_counts
from spendlens.schema import FLAG, RECORD_COLUMNS
from spendlens.session import checkpoint, run_concurrently
from spendlens.sources.warehouse import Warehouse

FACTS = "fact_ad_days"

# Maps each dimension table to its surrogate key, followed by its natural key attributes.
DIMENSIONS = {
    "dim_campaign": ("campaign_key", "campaign_id", "campaign_name", "objective"),
    "dim_ad_set": ("ad_set_key", "ad_set_id", "ad_set_name"),
    "dim_ad": ("ad_key", "ad_id", "ad_name"),
}
_KEYS = [key for key, *_ in DIMENSIONS.values()]
_ATTRIBUTES = [
    attribute for _, *attributes in DIMENSIONS.values() for attribute in attributes
]


class DuplicateDimensionEntry(RuntimeError):
    """A dimension has a duplicate natural or surrogate key, which would double-count facts."""


def publish_star_schema(warehouse: Warehouse) -> Counts:
    """Append new dimension members from the silver table, then overwrite the fact table.

    The existing facts are kept unless every new fact matches exactly one row in each dimension.
    """
    silver = warehouse.read(SILVER).select(*RECORD_COLUMNS, FLAG)
    # Ad attributes rarely change, so look up keys on the much smaller set of distinct combinations.
    distinct_attributes = checkpoint(silver.select(*_ATTRIBUTES).distinct())
    dim_counts = run_concurrently(
        warehouse.spark,
        lambda n: _extend_dimension(warehouse, n, distinct_attributes),
        DIMENSIONS,
    )

    key_lookup = distinct_attributes
    for name, (_, *attributes) in DIMENSIONS.items():
        key_lookup = join_on(key_lookup, warehouse.read(name), attributes)
    keys = [
        F.coalesce(key, F.raise_error(f"a fact has no {key}")).alias(key)
        for key in _KEYS
    ]
    facts = join_on(silver, key_lookup, _ATTRIBUTES, "left").select(
        *keys, *silver.drop(*_ATTRIBUTES).columns
    )
    counts = dim_counts | {FACTS: warehouse.publish(FACTS, facts)["rows"]}
    return log_stage_counts(
        "star schema", **{f"{name}_rows": count for name, count in counts.items()}
    )


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with its surrogate keys and dimension attributes.

    Attributes are looked up per distinct key combination, so the facts are joined only once.
    """
    facts = warehouse.read(FACTS)
    attribute_lookup = facts.select(*_KEYS).distinct()
    for name, (key, *_) in DIMENSIONS.items():
        attribute_lookup = attribute_lookup.join(warehouse.read(name), key)
    return facts.join(attribute_lookup, _KEYS).select(*_KEYS, *RECORD_COLUMNS, FLAG)


def _extend_dimension(
    warehouse: Warehouse, name: str, distinct_attributes: DataFrame
) -> int:
    """Append new members with keys after the current maximum and return the total row count."""
    key, *attributes = DIMENSIONS[name]
    new_members = distinct_attributes.select(*attributes).distinct()
    max_key = 0
    if warehouse.exists(name):
        existing_members = warehouse.read(name)
        new_members = join_on(new_members, existing_members, attributes, "left_anti")
        max_key = existing_members.agg(F.max(key)).first()[0] or 0
    numbered = running_totals(
        new_members.withColumn("members", F.lit(1)), attributes, ["members"]
    )
    new_key = F.col("members_before") + (max_key + 1)
    warehouse.append(name, numbered.select(new_key.alias(key), *attributes))

    count_exprs = (
        F.count("*"),
        F.count_distinct(key),
        F.count_distinct(F.struct(*attributes)),
    )
    row_count, key_count, member_count = warehouse.read(name).agg(*count_exprs).first()
    if not row_count == key_count == member_count:
        raise DuplicateDimensionEntry(
            f"{name} has {row_count} rows, {key_count} keys and {member_count} members"
        )
    return row_count
