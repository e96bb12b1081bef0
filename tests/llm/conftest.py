import random

import pytest

WORDS = "stone river under green music window seven quiet market paper during light garden often winter bridge".split()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Rows of made-up documents; extra columns share names with operators' outputs."""

    def make(texts, keys=None):
        keys = range(len(texts)) if keys is None else keys
        rows = [(k, t, "en", "web", "x", 1, True) for k, t in zip(keys, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans string, shard int, kept boolean")

    return make


@pytest.fixture(scope="session")
def prose():
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
