"""Mining jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.mining import duplicates, itemsets, network, newer_rules
from wardlens.mining.hierarchy import count_stays_per_node
from wardlens.mining.linkage import build_linked_person_profiles
from wardlens.plans.stays import read_stay_codes, read_stay_table
from wardlens.sources.folder import read_inputs, read_table
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import checkpoint, new_result_dir


def linked_person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ids that belong to the same person and build a combined comorbidity profile."""
    return build_linked_person_profiles(*read_inputs(spark, data_dir, "person_link"))


def code_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rule-flagged stays at every level of the code hierarchy."""
    return count_stays_per_node(
        read_stay_codes(spark, data_dir), read_table(spark, data_dir, "code_dictionary")
    )


def frequent_comorbidity_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.001, min_stays: int = 5
) -> DataFrame:
    """Mine frequent comorbidity itemsets of any size."""
    return itemsets.frequent_indicator_sets(
        read_stay_table(spark, data_dir), min_support, min_stays
    )


def approx_frequent_code_pairs(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find the code pairs that frequently co-occur in a stay."""
    return itemsets.frequent_code_pairs(read_stay_codes(spark, data_dir), min_support)


def code_network_centrality(
    spark: SparkSession, data_dir: str, min_stays: int = 3
) -> DataFrame:
    """Compute each code's centrality in the co-occurrence network."""
    return network.centrality(
        network.build_code_network(read_stay_codes(spark, data_dir), min_stays)
    )


def code_network_communities(
    spark: SparkSession, data_dir: str, min_stays: int = 3
) -> DataFrame:
    """Detect communities of co-occurring codes and compare them with the rule-based groups."""
    return network.detect_communities(
        network.build_code_network(read_stay_codes(spark, data_dir), min_stays)
    )


def similar_stay_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_codes: int = 6
) -> DataFrame:
    """Find the pairs of stays with identical or near-identical code sets."""
    return duplicates.find_similar_pairs(
        read_stay_codes(spark, data_dir), threshold, min_codes
    )


def identical_stay_groups(
    spark: SparkSession, data_dir: str, min_codes: int = 6
) -> DataFrame:
    """Group stays with identical code sets, such as those populated from the same template."""
    return duplicates.find_exact_duplicates(read_stay_codes(spark, data_dir), min_codes)


def newer_code_rule_derivation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive and save rules for the newer code system; return all candidates, checked against the dictionary."""
    diagnosis = read_table(spark, data_dir, "diagnosis")
    code_dictionary = read_table(spark, data_dir, "code_dictionary")
    candidates = checkpoint(
        newer_rules.derive_candidate_rules(diagnosis, code_dictionary)
    )
    overwrite_table(
        newer_rules.build_adopted_rules(candidates),
        output_dir or new_result_dir(spark, "newer-code-rules"),
    )
    return candidates
