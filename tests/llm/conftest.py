import os

import pytest

from frames import data_dir

# Rows made up for the tests: missing and empty values, repeated rows, shared
# passages, one very long text, and columns named like the operators' own.
PASSAGE = "one passage that several of these documents have in common, word for word and to the end"
WORDS = [f"w{n * 7919 % 10007}x{n % 13}" for n in range(30_000)]
ODD_DOCUMENTS = [
    (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho", "a"),
    (2, "alpha  beta gamma delta epsilon zeta eta\ttheta iota kappa lambda mu nu xi omicron pi rho", "a"),
    (3, "ALPHA beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi sigma", "b"),
    (4, None, "b"), (5, "", None), (6, " \n ", "a"), (7, "two words", "a"), (8, "Two words", "c"),
    (9, " ".join(WORDS), "a"), (10, " ".join(WORDS[:29_000]), "a"),
    *[(20 + n, f"start {n}\n  {PASSAGE} \nend {n} é 漢字 \U0001F600", "hot") for n in range(7)],
    (40, f"{PASSAGE}\n{PASSAGE}", "hot"), (41, PASSAGE.upper(), None),
    (50, "<|endoftext|> it's a test. CC-BY; all rights reserved  \x1c tail", "a"),
    (60, "same text twice over with more than five words", "a"), (61, "same text twice over with more than five words", "a"),
]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(doc_id, text, source, "xx", len(text or "")) for doc_id, text, source in ODD_DOCUMENTS]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", "'x' as ids", "1 as hash", "false as kept", "7 as n", "'y' as line", "0 as shingles",
                           "'z' as text_sha256", "5 as part", "1.5 as score", "9 as bucket")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def stored_documents(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))


@pytest.fixture(params=["odd", "stored", "none"])
def documents(request, odd_documents, stored_documents, no_documents):
    return {"odd": odd_documents, "stored": stored_documents, "none": no_documents}[request.param]
