"""Tests for table storage, source lookup and materialization of intermediate results."""

from pathlib import Path

import pytest

from forecourt.sources.dataset import (
    ConcurrentWriteError,
    Dataset,
    get_period_layout,
    open_target,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import COUNTRIES, SourceError, Sources
from tests.building import to_multiset, rows_of


def make_prices_df(spark, **prices):
    """Build a DataFrame with one (date, price) row per keyword argument, such as `y2020=5`."""
    values = ", ".join(
        f"(DATE'{year[1:]}-06-01', {price})" for year, price in prices.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows (date, price)")


def test_staged_rows_are_not_visible_until_committed(spark, target):
    dataset = Dataset(spark, target)
    dataset.replace("numbers", spark.range(3))
    staged = {name: dataset.stage(name, spark.range(5)) for name in ("numbers", "more")}
    assert Dataset(spark, target)["numbers"].count() == 3
    assert "more" not in Dataset(spark, target)
    dataset.commit(staged, {"job": 7})
    reopened = Dataset(spark, target)
    assert (reopened["numbers"].count(), reopened["more"].count()) == (5, 5)
    assert reopened.progress == {"job": 7}
    assert len(reopened.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, target):
    Dataset(spark, target).replace("numbers", spark.range(3))
    failing_df = spark.range(9).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        Dataset(spark, target).replace("numbers", failing_df)
    assert Dataset(spark, target)["numbers"].count() == 3


def test_concurrent_writers_conflict_only_on_same_table(spark, target):
    first_writer = Dataset(spark, target)
    second_writer = Dataset(spark, target)
    first_writer.replace("numbers", spark.range(1))
    second_writer.replace("other", spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace("numbers", spark.range(3))
    assert {
        name: Dataset(spark, target)[name].count() for name in ("numbers", "other")
    } == {
        "numbers": 1,
        "other": 2,
    }


def test_loads_latest_commit(spark, target):
    dataset = Dataset(spark, target)
    for commit_number in range(1, 14):
        dataset.commit({}, {"job": commit_number})
        assert Dataset(spark, target).progress == {"job": commit_number}


@pytest.mark.parametrize("period", ["year", "month", "week"])
def test_upsert_writes_only_incoming_rows(spark, setting, target, period):
    setting("spark.forecourt.partitionPeriod", period)
    dataset = Dataset(spark, target)
    layout = get_period_layout(spark)
    base_files = set(
        dataset.replace(
            "prices", make_prices_df(spark, y2019=1, y2020=2, y2021=3), layout
        ).inputFiles()
    )
    keys_df = make_prices_df(spark, y2020=0, y2021=0, y2022=0).select("date")
    dataset.commit(
        {
            "prices": dataset.stage_upsert(
                "prices", make_prices_df(spark, y2021=30, y2022=40), keys_df
            )
        }
    )
    reopened = Dataset(spark, target)
    assert rows_of(reopened["prices"], "price") == to_multiset((1,), (30,), (40,))
    assert rows_of(
        reopened.read(reopened.versions["prices"].corrections), "price"
    ) == to_multiset((30,), (40,))
    assert base_files < set(reopened["prices"].inputFiles())
    assert any(f"{period}=2019" in file for file in base_files)


def test_upserts_on_different_keys_apply_in_order_and_are_eventually_compacted(
    spark, target
):
    dataset, prices = Dataset(spark, target), {2019: 1, 2020: 1, 2021: 2}
    dataset.replace("prices", make_prices_df(spark, y2019=1, y2020=1, y2021=2))
    for step in range(8):
        year, price = 2020 + step % 3 if step % 2 else 2030 + step, step % 3
        updates_df = make_prices_df(spark, **{f"y{year}": price})
        dataset.commit(
            {
                "prices": dataset.stage_upsert(
                    "prices",
                    updates_df,
                    updates_df.select("date" if step % 2 else "price"),
                )
            }
        )
        prices = {
            key: old_price
            for key, old_price in prices.items()
            if step % 2 or old_price != price
        } | {year: price}
        assert rows_of(
            dataset["prices"].selectExpr("year(date) AS year", "price")
        ) == to_multiset(*prices.items())
    assert dataset.versions["prices"].corrections is None


def test_cleanup_preserves_recent_versions_and_data_from_other_runs(spark, target):
    previous_run_df = Dataset(spark, target).replace("numbers", spark.range(1))
    dataset = Dataset(spark, target)
    current_run_dfs = [
        dataset.replace("numbers", spark.range(count)) for count in (2, 3, 4)
    ]
    dataset.discard_superseded()
    assert len(list(Path(target, "data").iterdir())) == 3
    assert [df.count() for df in (previous_run_df, *current_run_dfs[1:])] == [1, 3, 4]


def test_compacts_only_fragmented_partitions(spark, target):
    dataset = Dataset(spark, target)
    for df in (
        make_prices_df(spark, y2020=1, y2021=2),
        make_prices_df(spark, y2021=3),
        make_prices_df(spark, y2021=3),
    ):
        dataset.commit(
            {"prices": dataset.stage_append("prices", df, get_period_layout(spark))}
        )
    before = dataset.versions["prices"]
    after = dataset.compacted("prices", before, max_folders=2)
    assert (after.folders["2020"], len(after.folders["2021"])) == (
        before.folders["2020"],
        1,
    )
    assert rows_of(dataset.read(after)) == rows_of(dataset.read(before))


def test_resolves_named_targets_from_session_config(spark, setting, target):
    setting("spark.forecourt.target.dev", target)
    assert open_target(spark, "dev").path == target
    with pytest.raises(ValueError, match="spark.forecourt.target.prod"):
        open_target(spark, "prod")


def test_source_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(SourceError, match="country_codes is not in"):
        Sources(spark, str(tmp_path))[COUNTRIES]
    spark.sql("SELECT 'AA' AS country_code").write.parquet(
        f"{tmp_path}/{COUNTRIES}.parquet"
    )
    with pytest.raises(
        SourceError, match="country_name string, currency_code string, euro_year int"
    ):
        Sources(spark, str(tmp_path))[COUNTRIES]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(Path(checkpoint_dir).name in file for file in files)
