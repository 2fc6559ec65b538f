"""From raw documents to sharded training data, in five stages.

Low-quality documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, sources are mixed to their target weights in training order, and the
result is cut into shards for multidimensional file pruning. Every stage's result is a table in
the session's shared folder, so a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casefile.llm import decontamination, mixing, quality, sharding, simhash
from casefile.llm.rows import stored
from casefile.llm.tables import read

STAGES = [
    ("quality rules", quality.keep_good),
    ("near-duplicates", simhash.keep_one_per_group),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("source mix", mixing.training_order),
    ("sharding", sharding.sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: its columns, with the shard and slot of each row."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
