from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Synthetic texts: empty, very long, near-duplicate, non-Latin, and with unusual whitespace and casing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\twords\n",
    "12 345 !!! ²",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ \u212a no\u00a0break\u2028line \x1c\x85 \x00",
    "日本語のテキスト 🙂👍🏽 𝒳𝒴𝒵",
    "it's <|endoftext|>they'll  \n\n  go<|endoftext|><|endoftext|> 'S",
    "same line\n \nsame line\n \nsame line\r\nother",
    "UNDER the\nM.I.T license; under the MIT-License, CC_BY_NC cc by ncé apache license version 2.0 version 20",
    "a" * 100_000,
    "Released under the MIT License. " * 5_000,
    *(" ".join(f"item{i}" for i in range(length)) for length in range(2_000, 2_012, 2)),
]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory of sf0.01 corpus tables, adding edge-case texts and columns that collide with output names."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ["documents", "labels", "pages", "embeddings"]:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        if name == "documents":
            edge_cases = [
                {"doc_id": 10**12 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        for (
            colliding_col
        ) in "kept score document words fingerprint shard slot verdict id count blocks digest".split():
            table = table.append_column(
                colliding_col, pa.repeat("unrelated", len(table))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    """Return the documents keyed by id, merged with their labels where available."""
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    documents = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | labels.get(row["doc_id"], {}) for row in documents}


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Return a function that runs a named SQL definition against the documents table."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT doc_id, text FROM '{corpus_dir}/documents.parquet'"
    )
    sql_dir = Path(__file__).parents[2] / "tillcast" / "llm" / "sql"
    return lambda name: connection.sql(
        (sql_dir / f"{name}.sql").read_text()
    ).to_arrow_table()


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda *texts: frame("doc_id bigint, text string", *enumerate(texts))
