"""Document quality classifier: an SVM with Naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by binary indicators of its hashed n-grams. Each indicator is scaled by its
log-count ratio between good and bad documents, and a linear hinge-loss model is fitted to these vectors.

Feature counts use all labelled documents, and scoring covers all documents. Only model fitting uses a
sample, limited to ``max_fit_rows`` rows and ``max_fit_indicators`` indicators.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    crc32,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shopstrata.llm.svm import Classifier, fit_classifier
from shopstrata.llm.tables import read_table
from shopstrata.llm.tasks import map_values, to_utf8_bytes
from shopstrata.operators.tasks import map_batches
from shopstrata.sources.scratch import (
    MAX_BROADCAST_ROWS,
    materialize,
    materialize_with_metric,
    temporary_scratch,
)

# Word shapes use separate buckets to avoid hash collisions with the many rare word bigrams.
WORD_BUCKETS = 1 << 18
SHAPE_BUCKETS = 1 << 16
FEATURES = WORD_BUCKETS + SHAPE_BUCKETS

MIN_SCORE = 0.3
MAX_FIT_ROWS = 10_000
MAX_FIT_INDICATORS = 16_000_000
HOLDOUT_MODULUS = 5

_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_CHARACTER_CLASSES = bytes.maketrans(
    _LOWER + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LOWER) + b"A" * 26 + b"0" * 10,
)
# The bitmap of labelled ids has 2**20 words of 64 bits.
_BITMAP_WORD_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_indicators(text: bytes) -> np.ndarray:
    """Return the distinct hash buckets of a text's word 1- and 2-grams and word-shape 1- to 3-grams.

    The shape of ``Hello!!`` is ``Aa!``, flagged if the word repeats the previous one. The shape sequence
    starts with a token for the text's approximate length, so even an empty text has an indicator.
    """
    word_hashes = _hash_words(text.lower())
    char_classes = np.frombuffer(b" " + text.translate(_CHARACTER_CLASSES), np.uint8)
    shape_text = char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    shape_hashes = _hash_words(
        b"length%d %b" % (len(word_hashes).bit_length(), shape_text)
    )
    shape_hashes[2:] += word_hashes[1:] == word_hashes[:-1]
    buckets = [
        _hash_ngrams(word_hashes, 2) % WORD_BUCKETS,
        WORD_BUCKETS + _hash_ngrams(shape_hashes, 3) % SHAPE_BUCKETS,
    ]
    sorted_buckets = np.sort(np.concatenate(buckets).astype(np.int32))
    return sorted_buckets[np.append(True, sorted_buckets[1:] != sorted_buckets[:-1])]


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _hash_ngrams(token_hashes: np.ndarray, max_n: int) -> np.ndarray:
    ngram_hashes = [token_hashes * _HASH_MULTIPLIER]
    for length in range(1, max_n):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + token_hashes[length:]) * _HASH_MULTIPLIER
        )
    return (np.concatenate(ngram_hashes) >> 32).astype(np.uint32)


def train(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
    max_fit_indicators: int = MAX_FIT_INDICATORS,
) -> Classifier:
    """Train a classifier on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Other label values, null ids and ids with conflicting labels are ignored. Labels are deduplicated, but
    duplicate documents each count. Null text is treated as empty. With only one class, every text is scored
    with the smoothed class prior; with no labels, the score is 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")
    ).filter("label = other")
    with temporary_scratch(documents.sparkSession):
        texts = documents.select("doc_id", to_utf8_bytes("text").alias("text"))
        examples = join_labels(
            texts, consistent_labels.select("doc_id", col("label").cast("int"))
        )
        sample_features, sample_labels = _collect_training_sample(
            examples, max_fit_rows, max_fit_indicators
        )
        return fit_classifier(
            count_indicators_by_class(examples), sample_features, sample_labels, cost
        )


def join_labels(
    texts: DataFrame, labels: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join on ``doc_id``. If labels are too large to broadcast, prefilter texts with a bitmap to reduce the shuffle."""
    labels, label_count = materialize_with_metric(labels, "labels", count("*"))
    if label_count <= max_broadcast_rows:
        return texts.join(broadcast(labels), "doc_id")
    id_hash = xxhash64(col("doc_id").cast("string"))
    word_index = shiftrightunsigned(id_hash, 64 - _BITMAP_WORD_BITS)
    bit_index = pmod(id_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = labels.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    candidates = texts.join(
        broadcast(bitmap),
        (word_index == col("word")) & (getbit("bits", bit_index) == 1),
        "semi",
    )
    return candidates.join(labels, "doc_id")


def count_indicators_by_class(examples: DataFrame) -> np.ndarray:
    """Return the document frequency of each indicator per ``label``."""
    partial_counts = map_batches(
        examples.select("label", "text"),
        _count_indicators,
        "feature int, bad long, good long",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, FEATURES), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    return counts


def _count_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"]):
            counts[label][ngram_indicators(text.as_py())] += 1
    seen_features = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "feature": seen_features,
            "bad": counts[0, seen_features],
            "good": counts[1, seen_features],
        }
    )


def _collect_training_sample(
    examples: DataFrame, max_rows: int, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the indicators and labels of a deterministic hash-ordered sample, within both size limits."""
    hashed = examples.withColumn("draw", xxhash64("doc_id"))
    hash_cutoff = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    indicators = map_values(
        lambda text: ngram_indicators(text).tobytes(), "binary", "text"
    )
    candidates = hashed.filter(col("draw") <= hash_cutoff).select(
        "draw", "label", indicators.alias("indicators")
    )
    deduplicated = materialize(
        candidates.groupBy("draw", "label").agg(
            F.min("indicators").alias("indicators")
        ),
        "sample",
    )

    sizes = (
        deduplicated.select("draw", (F.length("indicators") / 4).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_indicators
    ]
    sample = (
        deduplicated.filter(col("draw") <= max(selected_hashes.tolist(), default=None))
        .toArrow()
        .sort_by("draw")
    )
    return [
        np.frombuffer(row.as_buffer(), np.int32) for row in sample["indicators"]
    ], sample["label"].to_numpy()


def quality_score(text: Column | str, classifier: Classifier) -> Column:
    """Return the probability that a text is high quality, without truncating it. Null is scored as empty text."""
    broadcast_classifier = SparkSession.active().sparkContext.broadcast(classifier)
    return map_values(
        lambda value: broadcast_classifier.value.probability(ngram_indicators(value)),
        "double",
        to_utf8_bytes(text),
    )


def filter_by_quality(
    documents: DataFrame, classifier: Classifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicates."""
    return documents.filter(quality_score("text", classifier) >= min_score)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels from ``data_dir``, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a classifier trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train(documents, read_training_labels(spark, data_dir))
    held_out = is_held_out(col("doc_id"))
    score = quality_score("text", classifier)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
