import pytest

from starload.session import scratch_folder

# Invented rows for the tests: nulls, empty and repeated texts, repeated ids,
# a long text, and columns named like those that the operators add.
TEXTS = [
    None, "", " \n\t ", "one", "One two three four five six seven eight nine ten eleven",
    "a b c d e a b c d e f", "x y z\nx y z\n\nx y z \nhome | about | $5", "Überall größere Häuser, naïve cafés & <b>¡olé!</b>",
    "same words here again", "same words here again", "word " * 3000 + "end", "\x1cnot\x85white　space",
]


@pytest.fixture(scope="session")
def odd_texts():
    return TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, i, "kept") for i, t in enumerate(TEXTS)]
    rows += [rows[8], rows[3], (None, "no id", None, None, None, "kept"), (3, "other text under a used id", "de", "s1", 1, "kept")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, SIZE bigint, score string")


@pytest.fixture
def scratch(spark):
    return scratch_folder(spark, "test")
