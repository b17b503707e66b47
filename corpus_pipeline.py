"""From raw documents to training sequences, in five stages.

Every stage takes the documents that the one before has kept. ``run`` writes
each result to the session's shared checkpoint folder and reads it back, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm.jaccard import near_duplicate_groups
from supplylens.llm.mixing import mix_sources
from supplylens.llm.packing import pack_documents
from supplylens.llm.quality import fit_quality, score_quality
from supplylens.llm.repeats import remove_repeats
from supplylens.llm.shared import join_measured, repeated_ids, shared_folder

MIN_QUALITY = 0.3


def sheltered(docs: DataFrame):
    """``docs`` with columns that no stage reads under names that no stage adds, and how to get their names back."""
    names = {c: c if c in ("doc_id", "text", "source") else f"extra_{i}" for i, c in enumerate(docs.columns)}

    def restored(df: DataFrame, **changed: Column) -> DataFrame:
        return df.select(*[changed.get(old, F.col(new)).alias(old) for old, new in names.items()])

    return docs.toDF(*names.values()), restored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly bad."""
    rows, restored = sheltered(docs)
    model = fit_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(score_quality(rows, model, rows.columns).where(F.col("score") >= MIN_QUALITY))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and of rows that repeat its id the least one."""
    docs, restored = sheltered(docs)
    copies = near_duplicate_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    firsts = join_measured(docs, copies, "doc_id", "left_anti").select(*docs.columns)
    again = repeated_ids(docs)
    if again.isEmpty():
        return restored(firsts)
    least = (join_measured(firsts, again, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return restored(join_measured(firsts, again, "doc_id", "left_anti").select(*docs.columns).unionByName(least))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, in whole characters; other documents stay as they are."""
    rows, restored = sheltered(docs)
    rest = [c for c in rows.columns if c != "text"]
    cut = remove_repeats(rows.withColumn("missing", F.col("text").isNull()), keep=[*rest, "missing"], characters=True)
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        given = F.col(rows.columns[docs.columns.index("n_chars")])
        changed["n_chars"] = F.when(F.col("n_spans") > 0, F.length(text)).otherwise(given).cast("long")
    return restored(cut, **changed)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the mix is even enough, and put them in the order of the mix.

    Every file that is written of the result is one stretch of the mix, so the
    sequences packed from it follow the mix as well.
    """
    rows, restored = sheltered(docs)
    return restored(mix_sources(rows).repartitionByRange("progress").sortWithinPartitions("progress"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into training sequences, with the tokenizer in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_first_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training sequences."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
