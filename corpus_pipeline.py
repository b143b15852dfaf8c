"""Five-stage pipeline from raw documents to packed training tokens. Each stage writes its output to Parquet.

Each stage reads the full output of the previous one. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardlens.llm.frames import pack_input_columns, unpack_input_columns
from wardlens.llm.jobs import (
    SEQUENCE_TOKENS,
    TARGET_MIX,
    TOXIC_FROM,
    source_domain,
    toxicity_model,
)
from wardlens.llm.mixing import mix_sources
from wardlens.llm.packing import assemble_sequences, pack_pieces
from wardlens.llm.secret_scan import redact_secrets
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.llm.tokens import tokenize_into_pieces
from wardlens.session import get_session
from wardlens.sources.folder import read_table
from wardlens.sources.workspace import materialize_table

# A second epoch would reintroduce duplicates after deduplication, so reach the target mix by downsampling.
SINGLE_EPOCH_MIX = replace(TARGET_MIX, max_epochs=1, corpus_share=0.8)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs, TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``, which is null for null text."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the tokens, matching the target weights as closely as one epoch allows."""
    mix_input_df = docs.select(
        pack_input_columns(), "doc_id", "text", source_domain(), "lang", "source"
    )
    return unpack_input_columns(mix_sources(mix_input_df, SINGLE_EPOCH_MIX))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a training sequence."""
    pieces_df = tokenize_into_pieces(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized output.

    See each stage's operator for how it handles nulls, empty and long texts, duplicate rows, extra columns
    and empty tables. ``drop_copies`` keeps one row per set of duplicates and one of the rows with no words.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder for the training sequences, one per row"
    )
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
