"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.llm.language_id import keep_known_languages
from gleaner.llm.mixing import keep_mixture
from gleaner.llm.packing import pack_stage
from gleaner.llm.secret_scan import mask_secrets
from gleaner.llm.simhash_dedup import keep_one_of_each
from gleaner.llm.tables import read_table, stored

STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixture", keep_mixture),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
