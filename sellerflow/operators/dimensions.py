"""Configuration dimensions (marketplaces, pool routes) and their join strategy."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def dimension(df: DataFrame) -> DataFrame:
    """A configuration dimension, joined as is.

    No broadcast hint is forced: Spark broadcasts a join side only when its
    estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` and keeps
    a shuffle join beyond it, and adaptive execution re-decides from the
    measured size at run time.  The dimensions here are fixed-size
    configuration tables, so they are broadcast in practice.
    """
    return df


@dataclass(frozen=True)
class SalesRules:
    """Labels and lists that define the published daily aggregate."""

    # order statuses that mark a canceled order (compared lower-cased, untrimmed)
    canceled_statuses: tuple[str, ...] = ("canceled", "cancelled")
    # a channel starting with this (trimmed, lower-cased) is the marketplace itself
    marketplace_channel_prefix: str = "amazon"
    # country label of marketplaces unknown within the scope
    unknown_country: str = "UNK"
    # scopes that get a total row, its country label and marketplace label
    total_scopes: tuple[str, ...] = ("EU",)
    total_country: str = "EU"
    total_marketplace: str = "__ALL__"
    # checkpoint region of each scope; other scopes map to default_region
    regions: dict[str, str] = field(default_factory=lambda: {"NA": "NA"})
    default_region: str = "EU"


DEFAULT_RULES = SalesRules()


def region_of(scope: F.Column, rules: SalesRules = DEFAULT_RULES) -> F.Column:
    expr = F.lit(rules.default_region)
    for s, r in rules.regions.items():
        expr = F.when(scope == F.lit(s), F.lit(r)).otherwise(expr)
    return expr


def scope_zones(marketplaces: DataFrame) -> DataFrame:
    """scope -> time_zone (one zone per scope)."""
    return marketplaces.groupBy("scope").agg(F.min("time_zone").alias("time_zone"))
