"""Tests for running corpus jobs from the command line."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankcast.llm.__main__ import main
from tests.helpers import read_records
from tests.llm.test_revisits import A, build_response_record, build_revisit_record


@pytest.mark.parametrize("job", ["quality", "fingerprints"])
def test_job_writes_one_row_per_document(spark, sample, tmp_path, job):
    main([job, f"--data={sample}", f"--output={tmp_path / 'out'}"])
    assert len(pq.read_table(tmp_path / "out")) == len(
        read_records(sample, "documents")
    )


def test_resolves_revisits_from_warc_records_table(spark, tmp_path):
    # Both records are synthetic.
    records = [
        build_response_record("stored", "a.example", 1, A),
        build_revisit_record("again", "a.example", 2, A),
    ]
    pq.write_table(pa.table({"record": records}), tmp_path / "warc_records.parquet")
    main(["revisits", f"--data={tmp_path}", f"--output={tmp_path / 'out'}"])
    (row,) = pq.read_table(tmp_path / "out").to_pylist()
    assert (row["record_id"], row["outcome"], row["payload"]) == (
        "again",
        "resolved",
        b"stored",
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["urls", f"--data={tmp_path}", f"--output={tmp_path / 'out'}"])
    assert "Missing input: pages" in capsys.readouterr().err
