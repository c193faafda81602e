"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
as Parquet and read again as the ``docs`` of the next stage.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kudos.llm import queries
from kudos.session import checkpoint_dir
from kudos.sources.tables import read_table

STAGES = [
    ("toxicity", queries.without_toxic),
    ("exact dedup", queries.without_exact_copies),
    ("SimHash near-dedup", queries.without_near_copies),
    ("source mixing", queries.mixed_sources),
    ("packing", queries.packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    home = f"{checkpoint_dir(spark).rstrip('/')}/corpus-pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        out = f"{home}/{number}"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
