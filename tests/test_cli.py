"""Test the CLI end to end, from landing files to results."""

import re
from pathlib import Path

import pytest

from hourlake.catalog import all_queries
from hourlake.cli import main
from tests.builders import make_feed_documents, write_landing_files
from tests.compare import get_file_mtimes, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_daily_output_is_readable_by_sql_and_downstream_jobs(
    spark, tmp_path, lake, capsys
):
    write_landing_files(
        tmp_path / "landing",
        make_feed_documents(4, "2026-05-01 00:05", "2026-05-01", 24, pressure=1015),
    )
    main(["daily", f"{tmp_path}/landing", lake.root])
    assert len(lake.register_views()) == 11

    join_clause = "gold_hourly_facts JOIN gold_time_dim USING (time)"
    main(
        [
            "sql",
            lake.root,
            f"SELECT week, count(*) AS hours FROM {join_clause} GROUP BY week",
        ]
    )
    assert "|18  |24   |" in capsys.readouterr().out

    main(["query", "hourly_scores", lake.root, "--save", f"{tmp_path}/scores"])
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert (
        collect_sorted_rows(scores_df, "site_id", "surface_pressure_score")
        == [(4, 0.5)] * 24
    )
    assert (
        all_queries()["readings_with_units"](spark, lake.root).first().time_unit
        == "iso8601"
    )
    assert all_queries()["pressure_alerts"](spark, lake.root).isEmpty()


@pytest.mark.parametrize(
    "command, table",
    [
        ("infer --packed {data}/landing_files.parquet", "bronze/inferred/aq"),
        ("quarantine --packed {data}/landing_files.parquet", "bronze/intake"),
        ("monitor --packed {data}/landing_files.parquet", "gold/feed_readiness"),
        ("backfill --request 1,2026-01-01,2026-12-31 {data}", "gold/backfilled_facts"),
        ("refresh {data}", "gold/hourly_facts"),
        (
            "dashboard --profiles {data}/threshold_profiles.parquet {data}",
            "gold/daily_scorecard",
        ),
        ("follow-documents {data}", "gold/live_hourly_facts"),
        ("follow-hours {data}", "gold/district_tiles"),
        ("compact {data}", "silver/compacted_aq_hourly"),
        ("migrate {data}", "silver/migrated_weather_metadata"),
    ],
    ids=lambda text: text.split()[0],
)
def test_each_job_writes_its_table(odd_dir, lake, command, table):
    main([*command.format(data=odd_dir).split(), lake.root])
    assert get_file_mtimes(f"{lake.root}/{table}")


def test_export_is_partitioned_by_day(odd_dir, lake):
    main(["export", odd_dir, lake.root])
    assert any(Path(lake.gold("daily_documents")).glob("day=2026-03-29/*.json"))


def test_every_query_is_listed_with_its_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_every_query_is_documented():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"### `(\w+)`", markdown)) == sorted(all_queries())


def test_facts_before_first_fetch_are_empty(spark, odd_dir, tmp_path):
    main(["as-of", odd_dir, "2026-01-01T00:00", "--save", f"{tmp_path}/facts"])
    assert spark.read.parquet(f"{tmp_path}/facts").isEmpty()


def test_missing_table_exits_with_single_line_error(tmp_path):
    with pytest.raises(
        SystemExit, match=r"\Ahourlake query: .*hourly_history.parquet.*\Z"
    ):
        main(["query", "hourly_scores", str(tmp_path)])
