"""Tests for the corpus job CLI."""

from cabcarbon.llm.cli import main
from cabcarbon.llm.queries import URL_VERDICTS_SQL
from tests.comparing import assert_same_rows, run_sql


def test_job_writes_expected_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "verdicts")
    assert main(["url_verdicts", "--source", small_dir, "--output", output], spark) == 0
    assert_same_rows(spark.read.parquet(output), run_sql(URL_VERDICTS_SQL, small_dir))


def test_existing_output_is_rejected_before_job_starts(spark, small_dir, tmp_path):
    job_calls = []
    (tmp_path / "earlier.txt").write_text("kept")
    argv = ["--source", small_dir, "--output", str(tmp_path)]
    assert main(argv, spark, job=lambda *args: job_calls.append(args)) == 2
    assert not job_calls
    assert (tmp_path / "earlier.txt").read_text() == "kept"


def test_missing_table_fails_and_logs_table_name(spark, tmp_path, caplog):
    output = tmp_path / "groups"
    argv = ["exact_duplicates", "--source", str(tmp_path), "--output", str(output)]
    assert main(argv, spark) == 2
    assert "documents.parquet" in caplog.text
    assert not output.exists()
