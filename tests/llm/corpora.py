"""Helpers for building small synthetic corpora and reading sample tables as Python rows."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE école İstanbul ΟΔΟΣ 你好，世界 👩‍👩‍👧 é",
    "no break spaces\x85here\x1cand\x00there",
    "it's 12.5%, isn't it?\n\nYes.\nNo <|endoftext|> 'll",
]
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
accepted bucket bytes candidates copies copy count dimensions document draw fingerprint ids keep_id
kept key kind label lang_pred last length level looked_up_doc_id looked_up_lang name offset piece
place range rank rate rejected reserved root row rows running score selected sequence_id shard size
slot sort_key spans start target threshold toxic variant weight hash salt salts
""".split()


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def add_conflicting_columns(df):
    extra_columns = {
        name: F.lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def generate_text(seed, num_words, alphabet="aeinorst"):
    """Generate a text of random words of one to four letters; shorter words repeat more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
