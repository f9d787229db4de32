import pytest

#: Made-up texts: copies, near copies, shared passages, odd white space, other scripts, nothing at all.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    PASSAGE, PASSAGE, "Start here " + PASSAGE + " and end.", "x " * 500, None, "", " \n\t ", "one two", "été 日本 🙂  <|endoftext|>\n\n a",
    PASSAGE[:300] + " changed " + PASSAGE[300:], "a" * 3000, "word " * 3 + PASSAGE[100:], " ".join(f"own{i}" for i in range(400)),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Small documents with ids out of order, and extra columns whose names the operators use inside."""
    rows = [(i * 7 % 13, text, "en" if i % 2 else None, "s", len(text or ""), i, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long, digest string").repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}
