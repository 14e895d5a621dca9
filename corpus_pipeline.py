"""Prepare a corpus for training: keep good texts, one of each kind, free of benchmarks, as token ids.

Each stage takes the documents that the stage before it kept.  All stages but the
last return the columns of the documents table.

Defined results: an empty table stays empty; a null or empty text repeats and holds
nothing, and has no token ids if it reaches the end; of rows that repeat, one goes on;
rows without id are kept like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowform.llm.bpe_codec import encode_stage
from snowform.llm.decontaminate import keep_clean_documents
from snowform.llm.quality_gam import keep_good_documents
from snowform.llm.shingle_join import keep_one_of_each_class
from snowform.llm.staging import read_table, staged

STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", keep_clean_documents),
    ("byte-level BPE", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
