"""Graph queries over client identity links and the card-terminal network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillguard.analytics import networks
from tillguard.operators.dimensions import CLIENTS
from tillguard.queries.inputs import Extracts


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by shared passports or phone numbers."""
    return networks.find_identity_rings(Extracts(spark, data_dir).dimension(CLIENTS))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops, via shared passports or phones, from each client to the nearest blacklisted client."""
    extracts = Extracts(spark, data_dir)
    return networks.compute_blacklist_distances(
        extracts.dimension(CLIENTS), extracts.blacklist
    )


def card_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud through the card-terminal graph."""
    extracts = Extracts(spark, data_dir)
    return networks.propagate_risk(extracts.transactions, extracts.reviews)


def fraud_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core of the confirmed-fraud card-terminal graph by pruning one-off cases."""
    extracts = Extracts(spark, data_dir)
    return networks.find_fraud_core(extracts.transactions, extracts.reviews)
