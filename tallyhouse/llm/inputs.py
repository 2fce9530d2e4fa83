"""Corpus input tables and their declared schemas."""

from tallyhouse.sources.inputs import Input

DOCUMENTS = Input(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

PAGES = Input("pages", {"page_id": "bigint", "url": "string", "html": "string"})

EMBEDDINGS = Input(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
