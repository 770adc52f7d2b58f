"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the HeLI method (Jauhiainen et al., 2016). A word in any language's vocabulary is scored
by its log frequency in each language. An out-of-vocabulary word gets the mean score of its known
n-grams, at the longest length with a match. Features unseen in a language get a fixed penalty.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    CHUNK_BYTES,
    counts_to_offsets,
    index_in,
    ranges,
    run_offsets,
    rebatch_by_text_size,
    slice_texts_by_bytes,
)
from tableferry.llm.documents import select_id_and_text, to_utf8_bytes
from tableferry.llm.groups import hash_bucket
from tableferry.llm.tasks import (
    Batches,
    repartition_for_write,
    map_batches,
    map_text_column,
    repartition_small_input,
)
from tableferry.llm.units import WordUnits, rolling_fingerprints
from tableferry.operators.sizing import estimate_size_bytes
from tableferry.scratch import Scratch

UNDETERMINED = "und"
# A feature unseen in a language is scored as if its frequency were 10 ** -UNSEEN_FEATURE_PENALTY.
UNSEEN_FEATURE_PENALTY = 7.0
# With more languages than this, texts are scored in proportionally smaller chunks.
LANGUAGES_PER_CHUNK = 8
SAMPLE_KEY_RANGE = 2**62
OVERSAMPLE_MARGIN = 50
FEATURE_BYTES = 32

WORD_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "word": pa.string(), "count": pa.int64()}
)
PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def train_language_model(
    docs: DataFrame,
    max_documents: int = 1000,
    max_features: int = 500_000,
    max_ngram: int = 4,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling ``max_documents`` texts per language.

    The sample is the distinct texts with the lowest hashes, so duplicates count once and reruns
    are deterministic. The model keeps each language's most frequent words and n-grams, at most
    ``max_features`` in total, which bounds the data collected and broadcast. Rows with a null label
    or no letters are ignored; if no rows remain, the model has no languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = hash_bucket(SAMPLE_KEY_RANGE, "text").alias("draw")
    labelled = labelled.select(
        F.col("lang").cast("string").alias("lang"), to_utf8_bytes(), sample_key
    )
    with Scratch(docs.sparkSession) as scratch:
        keys = labelled.select("lang", "draw").distinct()
        keys, _ = scratch.store(repartition_for_write(keys, estimate_size_bytes(keys)))
        text_counts, num_languages = scratch.store(keys.groupBy("lang").count())
        top_k = max_features // max(1, num_languages * (max_ngram + 1))
        if not top_k:
            raise ValueError(f"max_features is too small for {num_languages} languages")
        thresholds = _compute_sample_thresholds(
            keys.join(F.broadcast(text_counts), "lang"), max_documents
        )
        sample = labelled.join(F.broadcast(thresholds), "lang").filter("draw <= limit")
        sample = sample.dropDuplicates(["lang", "draw"]).select("lang", "text")
        counts = _count_features(
            map_batches(sample, _count_words, WORD_COUNT_SCHEMA), max_ngram
        )
        counts, _ = scratch.store(
            repartition_for_write(counts, max_features * FEATURE_BYTES)
        )
        return LanguageModel.of(_select_top_features(counts, top_k).toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row.

    Predictions depend only on ``text``, which is never truncated. The score is the top language's
    normalized likelihood times the fraction of words the model can score. Ties go to the first
    language by name.

    Text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input produces empty output.
    """
    predictions = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", _predict_language(docs, model)
    )
    return predictions.select("doc_id", "guess.*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows identified as a known language with at least ``min_score``, unchanged.

    The default rejects text that scores about equally in two languages or is mostly unknown to the
    model. If the model has no languages, every row whose text contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = repartition_small_input(docs).select(
        F.struct("*").alias("row"), _predict_language(docs, model)
    )
    is_identified = (F.col("guess.lang_pred") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_text_column(
        F.col("text"), lambda texts: model_bc.value.identify(texts), PREDICTION_TYPE
    )
    return prediction.alias("guess")


def _compute_sample_thresholds(keys: DataFrame, size: int) -> DataFrame:
    """Return the ``limit`` per language that selects ``size`` of its ``count`` sample keys."""
    # Sample keys are uniform, so only the lowest few need to be shuffled to one task for ranking.
    candidates = keys.filter(
        F.col("draw") / SAMPLE_KEY_RANGE * F.col("count")
        <= 2 * size + OVERSAMPLE_MARGIN
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = candidates.withColumn("number", row_number).filter(
        F.col("number") <= size
    )
    return sampled.groupBy("lang").agg(F.max("draw").alias("limit"))


def _select_top_features(counts: DataFrame, top_k: int) -> DataFrame:
    """Select up to ``top_k`` features per language and length, with ``gain`` over the penalty.

    The cutoff comes from a histogram of feature counts, so tied features are kept or dropped
    together and no task has to rank an entire feature table.
    """
    group_cols = ["lang", "length"]
    window = Window.partitionBy(group_cols)
    histogram = counts.groupBy(*group_cols, "count").agg(F.count("*").alias("features"))
    histogram = histogram.withColumns(
        {
            "total": F.sum(F.col("count") * F.col("features")).over(window),
            "kept": F.sum("features").over(window.orderBy(F.desc("count"))),
        }
    )
    cutoffs = histogram.filter(F.col("kept") <= top_k).groupBy(*group_cols, "total")
    cutoffs = cutoffs.agg(F.min("count").alias("cutoff"))
    gain = F.greatest(
        UNSEEN_FEATURE_PENALTY + F.log10(F.col("count") / F.col("total")), F.lit(0.0)
    )
    top_features = counts.join(F.broadcast(cutoffs), group_cols).filter(
        "count >= cutoff"
    )
    return top_features.select(*group_cols, "feature", gain.alias("gain"))


def _count_words(batches: Batches) -> Batches:
    for chunk in rebatch_by_text_size(batches):
        words, text_indices = _tokenize_words(chunk["text"])
        table = pa.table({"lang": chunk["lang"].take(text_indices), "word": words})
        counts = table.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns(WORD_COUNT_SCHEMA.names).cast(
            WORD_COUNT_SCHEMA
        ).to_batches()


def _count_features(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Count words (as features of ``length`` 0) and the character n-grams of space-padded words."""
    length, padded = F.col("length"), F.col("padded")
    ngrams = (
        word_counts.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" ")))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(max_ngram))))
        .filter(length <= F.length(padded))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.length(padded) - length + 1))
        )
        .select(
            "lang", length, padded.substr(F.col("at"), length).alias("feature"), "count"
        )
        .filter("feature != ' '")
    )
    features = ngrams.union(word_counts.select("lang", F.lit(0), "word", "count"))
    return features.groupBy("lang", "length", "feature").agg(
        F.sum("count").alias("count")
    )


class _FeatureTable(NamedTuple):
    """Sparse table mapping each feature key to the languages that contain it and their gains."""

    keys: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_to(
        self, totals: np.ndarray, rows: np.ndarray, keys: np.ndarray | pa.Array
    ) -> np.ndarray:
        """Add each row's mean gain over matched keys to ``totals``; return the matched-row mask."""
        key_indices = index_in(keys, self.keys)
        rows = rows[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        match_counts = np.bincount(rows, minlength=len(totals))
        sizes = self.bounds[key_indices + 1] - self.bounds[key_indices]
        entries = ranges(self.bounds[key_indices], sizes)
        rows = np.repeat(rows, sizes)
        flat_indices = rows * totals.shape[1] + self.languages[entries]
        np.add.at(
            totals.reshape(-1), flat_indices, self.gains[entries] / match_counts[rows]
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies offset by the penalty: words in ``tables[0]``, n-grams in ``tables[n]``."""

    languages: list[str]
    tables: dict[int, _FeatureTable]

    @classmethod
    def of(cls, features: pa.Table) -> LanguageModel:
        languages = sorted(features["lang"].unique().to_pylist())
        tables = {}
        features = features.sort_by([("feature", "ascending"), ("lang", "ascending")])
        for length in features["length"].unique().to_pylist():
            rows = features.filter(pc.equal(features["length"], length))
            encoded = rows["feature"].combine_chunks().dictionary_encode()
            keys = encoded.dictionary
            if length:
                code_points = _code_points("".join(keys.to_pylist()))
                keys = pa.array(rolling_fingerprints(code_points, length)[::length])
            tables[length] = _FeatureTable(
                keys,
                run_offsets(encoded.indices.to_numpy()),
                index_in(rows["lang"], pa.array(languages)),
                rows["gain"].to_numpy().astype(np.float32),
            )
        return cls(languages, tables)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each UTF-8 encoded text."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), PREDICTION_TYPE)
        chunk_bytes = CHUNK_BYTES * LANGUAGES_PER_CHUNK // len(self.languages) + 1
        chunks = slice_texts_by_bytes(texts, chunk_bytes)
        return pa.concat_arrays([self._identify(texts[chunk]) for chunk in chunks])

    def _identify(self, texts: pa.Array) -> pa.Array:
        words, text_indices = _tokenize_words(texts)
        words = words.dictionary_encode()
        gains, is_scored = self._score_words(words.dictionary)
        word_ids = words.indices.to_numpy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values[word_ids], len(texts))

        totals = np.column_stack([sum_per_text(column) for column in gains.T])
        counts = np.bincount(text_indices, minlength=len(texts))
        # Words in a text are highly correlated, so evidence scales with sqrt(word count).
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(counts.clip(1))[
            :, None
        ]
        scores = sum_per_text(is_scored) / counts.clip(1) / (10.0**logits).sum(axis=1)
        lang_indices = np.where(counts > 0, totals.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, scores], fields=list(PREDICTION_TYPE)
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gain per language and a mask of words with any known feature."""
        gains = np.zeros((len(words), len(self.languages)))
        is_scored = np.zeros(len(words), bool)
        if 0 in self.tables:
            is_scored = self.tables[0].add_to(gains, np.arange(len(words)), words)
        oov_ids = np.flatnonzero(~is_scored)
        oov_words = words.take(oov_ids)
        code_points = _code_points(
            "".join(f" {word} " for word in oov_words.to_numpy(False))
        )
        word_ids = np.repeat(oov_ids, pc.utf8_length(oov_words).to_numpy() + 2)
        for length in sorted(filter(None, self.tables), reverse=True):
            fingerprints = rolling_fingerprints(code_points, length)
            in_word = np.flatnonzero(
                word_ids[: len(fingerprints)] == word_ids[length - 1 :]
            )
            is_scored |= self.tables[length].add_to(
                gains, word_ids[in_word], fingerprints[in_word]
            )
            needs_backoff = ~is_scored[word_ids]
            code_points = code_points[needs_backoff]
            word_ids = word_ids[needs_backoff]
        return gains, is_scored


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_char_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables indexed by code point.

    The lowercase table maps anything other than a letter or mark to a space.
    """
    characters = list(map(chr, range(min(size, sys.maxunicode + 1))))
    lowercased = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return _code_points("".join(lowercased)), np.array(
        [c.isalpha() for c in characters]
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words and return them with the index of their source text.

    A word is a run of letters and marks. Texts without any letter produce no words.
    """
    lines = [
        (text or b"").decode(errors="replace") + "\n" for text in texts.to_pylist()
    ]
    offsets = counts_to_offsets(np.array([len(line) for line in lines]))
    code_points = _code_points("".join(lines))
    to_lower, is_letter = _build_char_tables(1 << int(code_points.max()).bit_length())
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    code_points = to_lower[code_points]
    code_points[offsets[1:] - 1] = ord("\n")
    lines = str(code_points, "utf-32-le").encode().split(b"\n")[:-1]
    words = WordUnits(pa.array(lines, pa.binary(), mask=~has_letter))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return words.spelled().view(pa.string()), text_indices
