import pytest

# Texts made up for the tests, odd ones included.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "One  TWO", "a b c", "à b\x0bc\x0cd\re f",
    "same line\nsame line\n\n \nother", "x " * 9, " ".join(f"w{i}" for i in range(40)),
    " ".join(f"w{i}" for i in range(40)), " ".join(f"w{i}" for i in range(39)) + " changed",
    " ".join(["again and again the very same eight words here"] * 6), "#*$ % & | <> #",
    "long " * 3000 + "tail", " ".join(str(i) for i in range(5000)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, ["en", None, "de"][i % 3], ["b", "a", None, "c"][i % 4], "x", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[10], (None, "a null key", "en", "a", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row string, counts int, fingerprint int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
