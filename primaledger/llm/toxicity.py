"""Score documents for toxicity with a recurrent network over all their overlapping windows.

A single task trains the network on a bounded sample. The model is then shipped to every task, so
scoring takes one scan and no shuffle. A document's score is the maximum over its windows, so abuse
at the end of a long text counts as much as in a short one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from primaledger.llm.arrays import make_arrow_group_func, iter_text_chunks
from primaledger.llm.rows import select_with_passthrough, restore_with_results
from primaledger.llm.window_classifier import NetworkSettings, WindowClassifier
from primaledger.llm.window_training import fit

SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 8 * 2**20
THRESHOLD = 0.5


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: NetworkSettings = NetworkSettings(),
) -> WindowClassifier:
    """Fit a classifier on the `text` of documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    Training uses at most `sample_documents` full texts and `sample_bytes` per label, sampled by a
    hash of the id. This also bounds the model size. The result is deterministic for the same rows.

    Null labels, ids and texts are skipped, and an id with both labels is treated as toxic. If no
    training data remains, the classifier treats every text as non-toxic.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = xxhash64(lit(settings.seed), "doc_id")
    toxic, non_toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(sample_documents)
        for label in (True, False)
    )
    size = octet_length("text")
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast(toxic.union(non_toxic)), "doc_id")
        .filter(size <= sample_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min(sample_key).alias("lot"))
        .withColumn(
            "so_far",
            F.sum(size).over(Window.partitionBy("toxic").orderBy("lot", "text")),
        )
        .filter(col("so_far") <= sample_bytes)
    )
    model_rows = (
        sample.groupBy()
        .applyInArrow(make_arrow_group_func(_fit, settings), "model binary")
        .collect()
    )
    if not model_rows:
        return fit(pa.array([], pa.string()), np.empty(0, bool), settings)
    return WindowClassifier.from_bytes(model_rows[0].model, settings)


def _fit(settings: NetworkSettings, sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("text")
    classifier = fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )
    return pa.table({"model": [classifier.to_bytes()]})


def score_toxicity(documents: DataFrame, classifier: WindowClassifier) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 that depends only on the row's full `text`.

    All rows are preserved. A null text, or one without words, scores 0. An existing `toxicity`
    column is replaced, and all others pass through.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(classifier.score(texts))

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on the result.
    score_udf = score.asNondeterministic()
    return documents.withColumn("toxicity", score_udf(col("text").cast("string")))


def drop_toxic(
    documents: DataFrame, classifier: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    scored = score_toxicity(select_with_passthrough(documents, "text"), classifier)
    return restore_with_results(scored.filter(col("toxicity") < threshold))
