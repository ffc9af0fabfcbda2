"""A training corpus from raw documents: only those with a main language, without copies and near copies, with
personal data redacted, packed into token sequences.

``STAGES`` lists (name, function) pairs. A function takes ``(spark, docs, data_dir)`` and returns what the
stage keeps; ``run`` writes each result as Parquet and hands it, read again, to the next stage. All stages
but the last return the columns of their input. Null texts have no language and go in the first stage;
other columns may be null, and rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import exact, language, packing, pii, queries, simhash
from lakerefine.session import materialize

MAIN_LANGUAGE = 0.5


def _plain(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with numbered column names, which clash with none of an operator's, and the new names of
    ``doc_id`` and ``text``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("doc_id")], names[docs.columns.index("text")]


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of the whole row, as ids may repeat: two hashes of 64 bits, since among billions of rows
    some agree in one."""
    return docs.withColumn("row", F.struct(F.xxhash64(*docs.columns).alias("one"), F.xxhash64(F.lit(1), *docs.columns).alias("two")))


def _keep(docs: DataFrame, rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows whose digest is in ``rows``, each once, under their old names."""
    return docs.join(rows, "row", "left_semi").dropDuplicates(["row"]).drop("row").toDF(*names)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mostly in one language: it must hold at least ``MAIN_LANGUAGE`` of the letters. Those without a
    letter go, too, and no others if no document has a label to learn from."""
    plain, _, text = _plain(docs)
    labels = docs.select("text", "lang") if "lang" in docs.columns else docs.select("text", F.lit(None).alias("lang"))
    model = language.learn_languages(labels)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.predict_languages(plain, model, keys=plain.columns, text=text)
    return labelled.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE)).select(*plain.columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    plain, key, text = _plain(docs)
    marked = _marked(plain)
    groups = exact.exact_duplicates(marked, keys=[key, "row"], text=text)
    return _keep(marked, groups.where("kept").select("row"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    plain, key, text = _plain(docs)
    marked = _marked(plain)
    ids = marked.select(F.coalesce(key, F.abs("row.one")).alias("id"), "row", text)
    groups = simhash.near_duplicates(ids, keys=["id", "row"], text=text, shingle_words=4, max_bits=4)
    first = groups.groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("first"))
    return _keep(marked, first.select("first.row"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    plain, _, text = _plain(docs)
    clean = pii.redact(plain, pii.learn_proposals(plain, text), text).toDF(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece."""
    return packing.pack(docs, queries.tokenizer_path(), queries.END_OF_DOCUMENT, size=2048)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
