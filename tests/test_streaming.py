"""Tests that streaming results are independent of arrival order, batch size and restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from kerbflow.registry import all_queries
from kerbflow.schema import FEEDS
from kerbflow.streaming import queries
from tests import awkward_data
from tests.builders import add_file, write_tables
from tests.comparing import assert_same_table, run_sql

STREAMING_QUERIES = sorted(name for name in all_queries() if name.startswith("stream_"))
STREAMING_INPUT_TABLES = [*(feed.table for feed in FEEDS), "model_replies"]


def delete_last_checkpoint_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    [commits_dir] = Path(warehouse.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_result_with_backdated_files_and_replay(
    spark, tmp_path, warehouse, name
):
    tables = awkward_data.tables()
    run_stream = all_queries()[name]
    data_dir = write_tables(tmp_path / "data", taxi_zones=tables["taxi_zones"])
    for batch_index in range(3):
        # Backdate each batch by another year to simulate files copied with mtimes preserved.
        mtime = (datetime.now() - batch_index * timedelta(days=365)).timestamp()
        for table in STREAMING_INPUT_TABLES:
            os.utime(
                add_file(data_dir, table, tables[table][batch_index::3]), (mtime, mtime)
            )
        if batch_index == 2:
            delete_last_checkpoint_commit(warehouse)
        result_df = run_stream(spark, data_dir, warehouse.root)

    assert_same_table(result_df, run_sql(data_dir, f"FROM {name}"))
