"""Record linkage for people registered under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wardlens.columns import FLAG_MASK_COL, PERSON_ID_COL
from wardlens.operators.classify import with_indicator_mask
from wardlens.operators.graphs import connected_components
from wardlens.operators.rollup import merge_flag_masks, units_with_flags
from wardlens.operators.skew import salted_join
from wardlens.rules import INDICATORS
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import checkpoint


def build_linked_person_profiles(
    patient: DataFrame, diagnosis: DataFrame, person_link: DataFrame
) -> DataFrame:
    """Return each person id in ``patient`` with the combined profile of all directly or transitively linked ids.

    Links may pass through ids that have no stay. ``master_pid`` is the lowest id in the connected
    component that has a stay, and ``linked_ids`` counts the component's ids that have a stay.
    """
    person_flags = (
        units_with_flags(patient, diagnosis, PERSON_ID_COL)
        .dropna(subset=[PERSON_ID_COL])
        .groupBy(PERSON_ID_COL)
        .agg(merge_flag_masks())
    )
    components = connected_components(
        select_required_columns(person_link, "person_link", PERSON_ID_COL, "otherpid")
    )
    members = checkpoint(
        person_flags.join(
            components.withColumnRenamed("node", PERSON_ID_COL), PERSON_ID_COL, "left"
        ).withColumn("component", coalesce("component", PERSON_ID_COL))
    )
    component_profiles = members.groupBy("component").agg(
        F.min(PERSON_ID_COL).alias("master_pid"),
        count("*").alias("linked_ids"),
        merge_flag_masks(),
    )
    resolved = salted_join(
        members.drop(FLAG_MASK_COL),
        with_indicator_mask(component_profiles),
        ["component"],
        row_id=PERSON_ID_COL,
    )
    return resolved.select(
        PERSON_ID_COL,
        "master_pid",
        "linked_ids",
        INDICATORS.members().alias("indicators"),
    )
