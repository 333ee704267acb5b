"""Rows of results and texts of documents, sorted for comparison."""


def texts_of(docs) -> list[tuple[int, str]]:
    return sorted((row["doc_id"], row["text"] or "") for row in docs.select("doc_id", "text").collect())


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
