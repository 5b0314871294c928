"""Test that skewed groups produce exact results and are distributed across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    lead,
    row_number,
    spark_partition_id,
)

from hourlake.feeds import SOURCE_FILE_COLUMN, VERSION_COLUMN
from hourlake.operators.groups import (
    collapse_duplicates,
    join_grouped,
    expand_duplicates,
    with_group_summary,
    with_sequence,
)
from hourlake.operators.versions import (
    StoredFeed,
    get_readings_for_claims,
    get_stored_claims,
)
from tests.compare import assert_tables_equal


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_group_summary_distributes_skewed_group_evenly_across_tasks(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(30_000).withColumn("group", expr("if(id < 10000, 0, id DIV 2)"))
    summarized = with_group_summary(df, ["group"], "id").withColumn(
        "task", spark_partition_id()
    )

    actual = summarized.toArrow().to_pandas()
    assert (actual["smallest"] == actual["group"] * 2).all()
    assert (
        actual["size"] == actual["group"].map(lambda group: 2 if group else 10_000)
    ).all()
    rows_per_task = actual["task"].value_counts()
    assert (
        rows_per_task.sum() == 30_000
        and rows_per_task.max() < 1.2 * rows_per_task.mean()
    )


def test_joining_hot_key_to_its_count_uses_skew_join(session, capsys):
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(0, 30_000, numPartitions=4).withColumn(
        "key", expr("least(id, 3000)")
    )
    joined = join_grouped(df, df.groupBy("key").count(), ["key"])

    assert sum(row["count"] for row in joined.collect()) == 3_000 + 27_000**2
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_bucketed_sequence_matches_full_group_window(spark):
    df = (
        spark.range(-50, 400)
        .where("id % 7 != 0")
        .withColumn("key", expr("least(id % 5, 1)"))
    )
    group_window = Window.partitionBy("key").orderBy("id")
    expected = df.withColumns(
        {
            "position": row_number().over(group_window).cast("long"),
            "next": lead("id").over(group_window),
        }
    )
    assert_tables_equal(
        with_sequence(df, ["key"], "id", floor(col("id") / 8)), expected
    )


def test_versions_of_one_site_day_are_distributed_evenly_across_tasks(session):
    session.conf.set("spark.sql.adaptive.enabled", False)
    metadata = session.range(3000).selectExpr(
        f"string(id) AS {SOURCE_FILE_COLUMN}",
        "greatest(id, 1000) AS site_id",
        f"TIMESTAMP_NTZ '2026-05-01' + id * INTERVAL 1 SECOND AS {VERSION_COLUMN}",
    )
    readings = metadata.select(
        SOURCE_FILE_COLUMN,
        "site_id",
        explode(array_repeat(VERSION_COLUMN, 24)).alias("time"),
    )
    matched = get_readings_for_claims(
        readings, get_stored_claims(StoredFeed(readings, metadata))
    )

    rows_per_task = (
        matched.select(spark_partition_id()).toArrow().to_pandas().value_counts()
    )
    assert (
        rows_per_task.sum() == 3000 * 24
        and rows_per_task.max() < 1.2 * rows_per_task.mean()
    )


def test_collapse_and_expand_duplicates_round_trip_across_chunks(spark):
    df = spark.range(27).selectExpr("CASE WHEN id > 5 THEN least(id, 7) END AS value")
    expanded = expand_duplicates(collapse_duplicates(df), per_piece=3)
    copy_number = (
        row_number().over(Window.partitionBy("value").orderBy("value")).cast("long")
    )
    assert_tables_equal(expanded, df.withColumn("copy", copy_number))
