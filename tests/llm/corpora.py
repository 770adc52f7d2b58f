"""Small synthetic corpora for tests."""

import random
import re

EDGE_CASE_DOCUMENTS = [
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the  smallest\tid"),
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "no\u00a0break\u2003spaces\x1cjoin\x85words\x00too"),
    (905, "Ünïcödé 😀 ΣΊΣΥΦΟΣ 漢字 " * 9),
    (906, "a repeated row, long enough to hold a window of words or of bytes"),
    (906, "a repeated row, long enough to hold a window of words or of bytes"),
    (907, "one id"),
    (907, "for two texts"),
    (None, "a repeated row, long enough to hold a window of words or of bytes"),
    (None, None),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def random_text(rng, length, vocabulary=500):
    words = (
        f"w{rng.randrange(vocabulary)}" + "x" * rng.choice([0, 9])
        for _ in range(length)
    )
    return " ".join(words)


def make_repetitive_corpus(seed, num_docs=120):
    """Generate unique texts, exact and near duplicates, shared passages and periodic text."""
    rng = random.Random(seed)
    passages = [
        random_text(rng, length) for length in (3, 5, 6, 7, 8, 20, 34, 35, 36, 60)
    ]
    texts = ["a" * 3000, "ab " * 700, random_text(rng, 900, vocabulary=2)]
    while len(texts) < num_docs:
        random_value = rng.random()
        words = rng.choice(texts[3:] or passages).split(" ")
        if random_value < 0.3:
            words[rng.randrange(len(words))] = random_text(rng, rng.randrange(3))
        elif random_value < 0.85:
            prefix = random_text(rng, rng.randrange(50))
            words = [prefix, rng.choice(passages), random_text(rng, rng.randrange(50))]
        texts.append(rng.choice([" ", " ", " \n"]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))
