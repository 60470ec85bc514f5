"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) labels each word. Corpora only have document-level labels, so
training sequences are built in Spark by splitting documents into runs of words and shuffling the
runs across languages. Words are split on whitespace, lowercased and stripped of non-letters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybook.llm.averaging import mean_over_partitions
from waybook.llm.batches import (
    CHUNK_BYTES,
    Words,
    slices_by_size,
    lengths_to_offsets,
    split_words,
    remove_matches,
)
from waybook.llm.columns import id_column, text_column, extract_words
from waybook.llm.crf import (
    extract_features,
    forward_backward,
    gradient,
    parameter_shape,
    transition_potentials,
    word_potentials,
)
from waybook.sources.scratch import checkpoint

UNDETERMINED = "und"

DOCUMENTS_PER_LANGUAGE = 1000
LEXICON_WORDS = 1000
RUN_WORDS = range(4, 40)
RUNS_PER_CHAIN = 5
WORDS_PER_TASK = 300_000
WORDS_PER_STEP = 4096
MIN_STEPS = 16
LEARNING_RATE = 0.05

# Extract features from this many bytes of vocabulary at a time so they fit in the CPU cache.
_SPELLING_BYTES_PER_STEP = 1 << 15


class LanguageModel(NamedTuple):
    """Sorted language labels, the most frequent words of each language, and the CRF parameters."""

    languages: list[str]
    lexicons: list[pa.Array]
    parameters: np.ndarray


def fit_languages(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    epochs: int = 3,
) -> LanguageModel:
    """Train on `text` and `lang`, sampling `documents_per_language` whole texts per language.

    In each epoch, every task runs AdaGrad on its partition of the training sequences, and the
    resulting parameters are averaged. Texts are deduplicated. Rows with a null language or no
    letters are dropped; if no rows remain, the model has no languages.
    """
    runs = checkpoint(
        _split_into_runs(_sample_per_language(docs, documents_per_language))
    )
    word_counts = dict(runs.groupBy("lang").sum("words").collect())
    languages = sorted(word_counts)
    total_words = sum(word_counts.values())
    lexicons = _build_lexicons(runs, languages)
    parameters = np.zeros(parameter_shape(len(languages)))
    if len(languages) > 1:
        train_df = runs.repartition(
            -(-total_words // WORDS_PER_TASK)
        ).sortWithinPartitions("shuffled")
        train_df = checkpoint(train_df.select("lang", "text"))
        words_per_step = min(WORDS_PER_STEP, -(-total_words // MIN_STEPS))
        for epoch in range(epochs):
            model = LanguageModel(languages, lexicons, parameters)
            parameters = _train(
                train_df, model, words_per_step, LEARNING_RATE / (1 + epoch)
            )
    return LanguageModel(languages, lexicons, parameters)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict `lang_pred`, `score` and `segments` for each row of `docs` (`doc_id`, `text`).

    Each text is one sequence. `lang_pred` is the language with the highest expected fraction of
    words (ties break alphabetically), and `score` is that fraction. `segments` lists runs of words
    with the same most probable language, as `lang`, `first_word` (zero-based) and `words`.

    Null texts and texts without letters get "und" with score 0, as do all texts if the model has no
    languages. Rows are scored independently, so null ids and duplicates are preserved.
    """
    prediction = _prediction_column(docs.sparkSession, model).alias("label")
    return docs.select(id_column("doc_id").alias("doc_id"), prediction).select(
        "doc_id", "label.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` written mostly in one of `languages` (default: any known language).

    A model with no languages cannot classify text, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(text_column("text").rlike(r"\p{L}"))
    predictions = docs.select(
        F.struct("*").alias("row"),
        _prediction_column(docs.sparkSession, model).alias("it"),
    )
    is_allowed = F.col("it.lang_pred").isin(
        model.languages if languages is None else languages
    )
    is_confident = (F.col("it.score") > 0) & (F.col("it.score") >= min_score)
    return predictions.filter(is_allowed & is_confident).select("row.*")


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    labelled_docs = docs.select(
        F.col("lang").cast("string"), text_column("text").alias("text")
    )
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Prefilter by hash to about twice the sample size to avoid shuffling the remaining rows.
    counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    fractions = [
        F.when(F.col("lang") == lang, (2 * sample_size + 20) / count)
        for lang, count in counts
    ]
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = valid_docs.filter(
        sample_key <= F.coalesce(*fractions, F.lit(0.0))
    ).distinct()
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return candidates.withColumn("draw", sample_rank).filter(
        F.col("draw") <= sample_size
    )


def _split_into_runs(sample: DataFrame) -> DataFrame:
    """Split each text into word runs, using one random length per text, and add a shuffle key."""
    run_length = (
        F.pmod(F.hash("text"), F.lit(len(RUN_WORDS))) + RUN_WORDS.start
    ).alias("length")
    runs_expr = "transform(sequence(1, size(words), length), start -> slice(words, start, length))"
    return (
        sample.select(
            "lang", "draw", extract_words(F.col("text")).alias("words"), run_length
        )
        .select("lang", "draw", F.posexplode(F.expr(runs_expr)).alias("number", "run"))
        .select(
            "lang",
            F.array_join("run", " ").alias("text"),
            F.size("run").alias("words"),
            F.xxhash64("lang", "draw", "number").alias("shuffled"),
        )
    )


def _build_lexicons(runs: DataFrame, languages: list[str]) -> list[pa.Array]:
    normalized_text = F.regexp_replace(F.lower("text"), r"[^\p{L} ]+", "")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        runs.select("lang", F.explode(extract_words(normalized_text)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= LEXICON_WORDS)
    )
    words_by_language = dict(
        top_words.groupBy("lang").agg(F.collect_list("word")).collect()
    )
    return [
        pa.array(words_by_language.get(language, []), pa.string())
        for language in languages
    ]


def _train(
    train_df: DataFrame, model: LanguageModel, words_per_step: int, learning_rate: float
) -> np.ndarray:
    model_broadcast = train_df.sparkSession.sparkContext.broadcast(tuple(model))

    def run_adagrad(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        languages, lexicons, initial_params = model_broadcast.value
        parameters = initial_params.copy()
        grad_sq_sum = np.full_like(initial_params, 1e-2)
        num_words = 0
        for batch in batches:
            words = _letters_only(split_words(batch["text"]))
            labels = np.array(
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            )
            for minibatch in slices_by_size(words.lengths, words_per_step):
                lengths = words.lengths[minibatch]
                ids = words.ids[
                    words.offsets[minibatch.start] : words.offsets[minibatch.stop]
                ]
                vocab_ids, ids = np.unique(ids, return_inverse=True)
                features = extract_features(words.vocabulary.take(vocab_ids), lexicons)
                sequence_lengths = np.add.reduceat(
                    lengths, range(0, len(lengths), RUNS_PER_CHAIN)
                )
                grad = gradient(
                    parameters,
                    features,
                    ids,
                    sequence_lengths,
                    np.repeat(labels[minibatch], lengths),
                )
                grad_sq_sum += grad**2
                parameters += learning_rate * grad / np.sqrt(grad_sq_sum)
            num_words += len(words.ids)
        return parameters, num_words

    return mean_over_partitions(train_df, run_adagrad, model.parameters.shape)


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    model_broadcast = spark.sparkContext.broadcast(tuple(model))
    segments_type = "ARRAY<STRUCT<lang: STRING, first_word: BIGINT, words: BIGINT>>"
    # Memory usage scales with the number of words times the number of languages.
    chunk_bytes = 4 * CHUNK_BYTES // max(4, len(model.languages))

    @F.arrow_udf(f"STRUCT<lang_pred: STRING, score: DOUBLE, segments: {segments_type}>")
    def label_words(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
        return pa.concat_arrays(
            [_label_texts(texts[chunk], *model_broadcast.value) for chunk in chunks]
        )

    # Marked nondeterministic only to stop the optimizer from evaluating it once per accessed field.
    return label_words.asNondeterministic()(text_column("text"))


def _label_texts(
    texts: pa.Array,
    languages: list[str],
    lexicons: list[pa.Array],
    parameters: np.ndarray,
) -> pa.StructArray:
    words = _letters_only(
        split_words(texts if languages else pa.repeat("", len(texts)))
    )
    lengths, marginals = words.lengths, np.zeros((0, 1))
    if len(words.ids):
        chunks = slices_by_size(
            pc.binary_length(words.vocabulary).to_numpy() + 1, _SPELLING_BYTES_PER_STEP
        )
        feature_chunks = (
            extract_features(words.vocabulary[chunk], lexicons) for chunk in chunks
        )
        potentials = np.concatenate(
            [word_potentials(parameters, features) for features in feature_chunks]
        )
        transitions = transition_potentials(parameters)
        marginals, _ = forward_backward(potentials, words.ids, lengths, transitions)
    label_names = pa.array([*languages, UNDETERMINED])
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    expected_counts = np.stack(
        [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T]
    )
    text_labels = np.where(lengths > 0, expected_counts.argmax(axis=0), len(languages))
    scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1.0)

    word_labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(
        np.diff(word_labels, prepend=-1) | np.diff(text_indices, prepend=-1)
    )
    first_words = starts - words.offsets[text_indices[starts]]
    runs = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            first_words,
            np.diff(starts, append=len(word_labels)),
        ],
        ["lang", "first_word", "words"],
    )
    run_offsets = lengths_to_offsets(
        np.bincount(text_indices[starts], minlength=len(texts))
    )
    segments = pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs)
    return pa.StructArray.from_arrays(
        [label_names.take(text_labels), scores, segments],
        ["lang_pred", "score", "segments"],
    )


def _letters_only(words: Words) -> Words:
    return words.respelled(pc.utf8_lower(remove_matches(words.vocabulary, r"\P{L}+")))
