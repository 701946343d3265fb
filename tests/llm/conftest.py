import random

import pytest

SYLLABLES = ["an", "the", "ing", "or", "es", "ti", "ble", "re", "ha", "nd", "ou", "st"]


def invented(rng: random.Random, words: int) -> str:
    """Made-up prose of made-up words."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """300 invented documents: some noisy (quality 0), some with an invented insult (toxic 1); odd rows at the end."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(300):
        text, bad, toxic = invented(rng, rng.randint(60, 200)), i % 6 == 0, i % 5 == 0
        if bad:
            text = " ".join(w + "$$$" for w in text.split())
        if toxic:
            text = text.replace(" ", " grumblehead ", 2)
        docs.append((i, text, "xx", f"s{i % 3}", len(text)))
        labels.append((i, 0 if bad else 1, int(toxic)))
    docs += [(1000, None, None, None, None), (1001, "", "xx", "s0", 0), (1002, "word", None, "s1", 4),
             (1003, "a " * 50_000, "xx", "s2", 100_000)]
    labels.append((2000, None, None))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
