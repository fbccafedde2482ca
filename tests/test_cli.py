"""The command-line runner lists jobs and writes a job's result."""

from auditlake.__main__ import main
from auditlake.jobs import available_jobs


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "audit_division_bridge" in out and "replicate_source_tables" in out
    assert len(available_jobs()) >= 80


def test_runs_a_job_to_an_output_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "bu")
    assert main(["business_units", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["id", "entity_name", "cc_sort_order"]
