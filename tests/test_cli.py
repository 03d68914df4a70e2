import pytest

from forecourt.cli import main
from forecourt.jobs import JOBS
from forecourt.sources.dataset import Dataset
from forecourt.sources.tables import ARCHIVE


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(JOBS)


def test_writes_report_to_table_named_after_job(spark, small_dir, target, capsys):
    assert (
        main(["run", "country_freshness", "--sources", small_dir, "--target", target])
        == 0
    )
    assert "days_behind" in capsys.readouterr().out
    assert main(["tables", "--target", target]) == 0
    table_name, table_path = capsys.readouterr().out.split()
    assert table_name == "country_freshness"
    assert (
        spark.read.parquet(table_path).count()
        == Dataset(spark, target)[table_name].count()
        > 0
    )


def test_parses_typed_job_options_and_rejects_unknown_options(spark, small_dir):
    backfill_args = ["run", "backfill_long_prices", "--sources", small_dir, "--option"]
    with pytest.raises(ValueError, match="from 2030-01-01 to 2005-06-30 is empty"):
        main([*backfill_args, "first=2030-01-01"])
    with pytest.raises(SystemExit, match="first, last"):
        main([*backfill_args, "size=3"])


def test_load_requires_target_and_known_source(spark, small_dir, target):
    for arguments in (["load"], ["load", "--target", target, "--source", "other"]):
        with pytest.raises(SystemExit):
            main(arguments)
    assert (
        main(["load", "--target", target, "--source", ARCHIVE, "--input", small_dir])
        == 0
    )
    assert ARCHIVE in Dataset(spark, target)


def test_passing_tests_exit_with_zero(spark, empty_dir):
    assert main(["test", "--sources", empty_dir]) == 0
