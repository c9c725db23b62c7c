"""From raw documents to packed training sequences.

Each stage gets what its predecessor kept, written as Parquet and read
again, so that a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.language_id import keep_identified
from leadflow.llm.mixing import draw_mix
from leadflow.llm.near_copies import keep_one_per_group
from leadflow.llm.packing import pack_corpus
from leadflow.llm.secret_scan import mask_secrets
from leadflow.llm.storage import documents, stored

STAGES = [
    ("language identification", keep_identified),
    ("near copies", keep_one_per_group),
    ("secrets", mask_secrets),
    ("source mix", draw_mix),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        # All stages but the last keep the documents' columns; their functions take (spark, docs, sf_dir).
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
