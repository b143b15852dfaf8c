"""Roll up counts through the code hierarchy, from individual codes to chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from wardlens.columns import CODE_COL, FLAG_MASK_COL, STAY_ID_COL
from wardlens.operators.classify import with_flag_mask
from wardlens.operators.graphs import find_ancestors
from wardlens.operators.skew import dimension_join
from wardlens.sources.schemas import select_required_columns


def count_stays_per_node(
    stay_codes: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Count the codes, stays and flagged stays in the subtree rooted at each dictionary entry.

    Stay counts are distinct per entry, so they are not additive across the hierarchy. A stay is
    flagged for an entry if any of its codes in that subtree sets a flag.
    """
    ancestors = find_ancestors(
        select_required_columns(
            code_dictionary, "code_dictionary", CODE_COL, "parentcode"
        )
    ).toDF(CODE_COL, "entry")
    stay_counts = (
        dimension_join(
            with_flag_mask(stay_codes), ancestors, CODE_COL, group=STAY_ID_COL
        )
        .groupBy(STAY_ID_COL, "entry")
        .agg(bool_or(col(FLAG_MASK_COL) != 0).alias("flagged"))
        .groupBy("entry")
        .agg(count("*").alias("stays"), count_if("flagged").alias("flagged_stays"))
    )
    code_counts = ancestors.groupBy("entry").agg(count("*").alias("covered_codes"))
    return (
        code_counts.join(stay_counts, "entry", "left")
        .fillna(0)
        .withColumnRenamed("entry", CODE_COL)
    )
