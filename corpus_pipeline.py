"""From raw documents to token ids: filter, drop near copies, mask personal data, mix sources, tokenize.

Every stage takes (spark, docs, folder of the tables) and returns a table that
is written as Parquet and read back as the next stage's input. All but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import staged, table
from quarry.llm.mixing import take_mix
from quarry.llm.personal_data import mask_documents
from quarry.llm.quality import keep_good
from quarry.llm.similar import drop_near_copies
from quarry.llm.tokens import tokenize_corpus

STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_documents),
    ("mix", take_mix),
    ("tokens", tokenize_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, one after the other."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
