"""A search index of text files, each with its main topic, kept current as files arrive.

Topics come from a saved model that arriving files never change. Rows are put into the
index by path, so a batch that is applied again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.text import kept_file_tokens
from strata.operators import keyed_index
from strata.operators import topics as T
from strata.operators import vectors as V
from strata.session import new_work_dir, read_if_written
from strata.streaming.common import limit_lookup_tasks

_INDEX_TYPE = (
    "path string, modified_at timestamp_ntz, size_bytes long, topic int, probability double, terms array<string>"
)


def start(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    model_folder: str,
    index_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    n_buckets: int = 8,
) -> StreamingQuery:
    """Index the files arriving in ``source_folder`` as rows of path, content, modified_at and size_bytes.

    ``n_buckets`` is fixed when the index is made: about one for each million files expected.
    """
    model, vocabulary = T.load_model(spark, model_folder)
    words = T.topic_terms(T.describe_topics(model), vocabulary).groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias("terms")
    )
    words = words.checkpoint()  # ten words a topic, read again by every batch
    vocab_size = vocabulary.count()
    if read_if_written(spark, f"{index_folder}/buckets") is None:
        keyed_index.create_index(spark.createDataFrame([], _INDEX_TYPE), index_folder, "path", n_buckets)

    def write(batch: DataFrame, _id: int) -> None:
        files = newest_files(batch).persist()
        try:
            keyed_index.upsert(main_topics(files, model, vocabulary, vocab_size, words), index_folder)
        finally:
            files.unpersist()

    limit_lookup_tasks(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_folder).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def newest_files(batch: DataFrame) -> DataFrame:
    """Non-empty files with their tokens; of a path that arrived twice, the newest."""
    files = batch.where(F.length("content") > 0).select(
        "path", "modified_at", "size_bytes", kept_file_tokens("content").alias("tokens")
    )
    newest = files.groupBy("path").agg(F.max_by(F.struct("modified_at", "size_bytes", "tokens"), "modified_at").alias("f"))
    return newest.select("path", "f.*")


def main_topics(files: DataFrame, model, vocabulary: DataFrame, vocab_size: int, words: DataFrame) -> DataFrame:
    """The index rows of ``files``: topic, probability and terms are null without a known term."""
    folder = new_work_dir(files.sparkSession, "arrived-vectors")
    counts = V.doc_term_counts(files, vocabulary, "path")
    V.write_vectors(V.sparse_count_arrays(counts, files, vocab_size, "path"), folder, "path")
    scored = T.mixture_extremes(T.topic_mixtures(model, V.read_vectors(files.sparkSession, folder), "path"), "path")
    topics = scored.select("path", F.col("max_topic").alias("topic"), F.col("max_prob").alias("probability"))
    tagged = files.join(topics, "path").join(F.broadcast(words), "topic", "left")
    return tagged.select("path", "modified_at", "size_bytes", "topic", "probability", "terms")
