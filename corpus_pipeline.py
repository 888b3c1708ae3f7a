"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and returns the documents it keeps,
with the columns of `documents`; the last returns where their tokens go. `run`
writes each stage's result as Parquet in the shared checkpoint folder, so a
later stage, or a lost executor, never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import decontaminate, near_duplicates, packing, repeats, toxicity
from blotter.llm.jobs import tokenizer_file
from blotter.session import output_dir

ROW_KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a key that only rows of equal id and text share.

    Ids may repeat or be NULL, so an id alone could drop another document's text or keep a bad one.
    """
    return docs.withColumn(ROW_KEY, F.struct(F.col("doc_id").alias("id"), F.md5("text").alias("text_md5")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on `labels` does not find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; a repeated row stays once."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(
        rows.select(ROW_KEY, "text"), id_col=ROW_KEY, shingle_words=4, max_bits=4
    )
    others = groups.where(F.col(ROW_KEY) != F.col("component_id")).select(ROW_KEY)
    copy = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    once = rows.withColumn("_copy", copy).where("_copy = 1")
    return once.join(others, ROW_KEY, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once.

    Characters that a cut splits are dropped, and `n_chars` is counted anew.
    Documents without such a string stay as they are, also where text is NULL.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    rows = docs.select(F.struct(others, F.col("text").isNull().alias("no_text")).alias("row"), "text")
    left = repeats.remove_repeats(rows, "row", min_bytes=200)
    kept, cut = F.col("kept").cast("string"), F.col("n_removed") > 0
    whole = F.when(cut, F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))).otherwise(kept)
    texts = left.select("row.others.*", F.when(~F.col("row.no_text"), whole).alias("text"), cut.alias("_cut"))
    counted = F.when(F.col("_cut"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return texts.withColumn("n_chars", counted).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that restate no benchmark item."""
    rows = _keyed(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.contaminated_passages(rows.select(ROW_KEY, "text"), benchmark, id_col=ROW_KEY)
    return rows.join(found.select(ROW_KEY).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeats", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's result."""
    folder = output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
