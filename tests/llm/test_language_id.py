"""Test language identification against a reference scoring implementation."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest

from tableferry.llm import identify_languages, keep_identified, train_language_model
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.support import collect_multiset

SCHEMA = "text string, lang string"
# Two synthetic languages that share some syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "ö"],
    "bb": ["stru", "ne", "vor", "mi", "жи"],
}


def random_sentence(rng, lang, length):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(length)
    )
    return " ".join(words)


def extract_ngrams(word, length):
    padded = f" {word} "
    ngrams = (padded[i : i + length] for i in range(len(padded) - length + 1))
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


@pytest.fixture
def labelled():
    rng = random.Random(4)
    return [
        (random_sentence(rng, lang, 8), lang) for lang in SYLLABLES for _ in range(5)
    ]


def test_scoring_backs_off_from_words_to_shorter_ngrams(frame, clashing, labelled):
    counts = defaultdict(Counter)
    for text, lang in labelled:
        for length in range(5):
            counts[lang, length].update(
                g for word in text.split() for g in extract_ngrams(word, length)
            )

    def score_word(word, lang):
        for length in 0, 4, 3, 2, 1:
            vocabulary = sum((counts[other, length] for other in SYLLABLES), Counter())
            if known := [
                ngram for ngram in extract_ngrams(word, length) if ngram in vocabulary
            ]:
                lang_counts = counts[lang, length]
                return fmean(
                    (
                        7 + math.log10(lang_counts[g] / lang_counts.total())
                        if g in lang_counts
                        else 0
                    )
                    for g in known
                )

    ignored_rows = [(None, "aa"), ("123", "cc"), ("unlabelled", None), labelled[0]]
    model = train_language_model(clashing(frame(SCHEMA, *labelled, *ignored_rows)))
    rng = random.Random(5)
    texts = [
        random_sentence(rng, lang, n) for lang in SYLLABLES for n in [1, 2, 3] * 9
    ] + ["qkq", "zuz"]
    for text, prediction in zip(
        texts, model.identify(pa.array(texts, pa.binary())).to_pylist()
    ):
        totals = {
            lang: sum(score_word(word, lang) for word in text.split())
            for lang in SYLLABLES
        }
        margin = abs(totals["aa"] - totals["bb"]) / math.sqrt(len(text.split()))
        assert prediction["lang_pred"] == max(totals, key=totals.get)
        assert prediction["score"] == pytest.approx(1 / (1 + 10**-margin), abs=1e-5)


def test_edge_case_texts(frame, documents, labelled):
    model = train_language_model(frame(SCHEMA, *labelled))
    long_text = "STRU, " * 50_000 + "KÄLO-kalo! " * 60_000
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 😀 \u0301"),
        (2, "漢字"),
        (3, long_text),
        (4, "ЖИ"),
        (4, "ЖИ"),
    ]
    predictions = identify_languages(documents(rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    predictions = {row.doc_id: (row.lang_pred, round(row.score)) for row in predictions}
    assert [predictions[i] for i in (901, 902, 903, 1)] == [("und", 0)] * 4
    assert [predictions[i] for i in (2, 3, 4)] == [("aa", 0), ("aa", 1), ("bb", 1)]

    docs_df = documents([(901, None), *rows[-5:]])
    identified_df = keep_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns and collect_multiset(
        identified_df.select("doc_id")
    ) == {3: 1, 4: 2}


def test_training_respects_max_documents_and_max_features(frame, labelled):
    docs_df = frame(SCHEMA, *labelled)
    assert len(train_language_model(docs_df, max_documents=1).tables[0].gains) <= 16
    tables = train_language_model(docs_df, max_features=30).tables.values()
    assert 0 < sum(len(table.gains) for table in tables) <= 30


def test_features_with_tied_counts_are_kept_or_pruned_together(frame):
    docs_df = frame(SCHEMA, ("a a a b b c c d e f", "aa"))
    vocabularies = [
        train_language_model(docs_df, max_features=5 * n).tables[0].keys
        for n in (2, 5, 6)
    ]
    assert ["".join(words.to_pylist()) for words in vocabularies] == [
        "a",
        "abc",
        "abcdef",
    ]


def test_empty_training_set(frame, documents):
    model = train_language_model(frame(SCHEMA))
    docs_df = documents([(1, "words"), (2, "123")])
    assert collect_multiset(identify_languages(docs_df, model)) == {
        (1, "und", 0.0): 1,
        (2, "und", 0.0): 1,
    }
    assert collect_multiset(keep_identified(docs_df, model).select("doc_id")) == {1: 1}
    assert identify_languages(documents([]), model).collect() == []
