import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string"


@pytest.fixture()
def table(spark):
    """Documents from (doc_id, text, source) rows, with extra columns whose names operators might use themselves."""

    def make(rows):
        full = [(i, t, None, s, None if t is None else len(t), "k", "s") for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made-up texts with odd cases: null, empty, blank, one word, marks alone, rows that repeat, a null id, a very long text.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, "  \n\t ", None), (4, "one", "b"), (5, "!!! ...", "b"), (6, "one", "b"), (6, "one", "b"),
    (None, "no id here, just words", "c"), (7, "é́ ß 中文\r\nline two", "c"), (8, "long words go on and on " * 8000, "a"), (-9, "x\0y  z", ""),
]


@pytest.fixture()
def odd():
    return list(ODD)
