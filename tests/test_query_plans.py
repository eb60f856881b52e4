"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest
from millrace.feeds.feed import Feed
from millrace.plans import cells, county
from millrace.plans.county import FEED_HEADER
from millrace.sources.objects import select_objects
from millrace.sources.tables import load_table
from millrace.uploads.schemas import profile_upload_columns, get_upload_shapes
from tests.support import (
    assert_same_rows,
    parquet_bytes,
    get_physical_plan,
    settings,
    write_tree,
)


def get_operator_input_columns(df, operator):
    """Return the input column names for each occurrence of ``operator`` in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(rf"\) {operator}\nInput.*", plan)
    ]


def test_feed_is_parsed_once_in_jvm_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        Feed(
            county.load(spark, awkward_dir, "county_objects"), FEED_HEADER
        ).typed_rows()
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("makeValid") == 1
    assert "uploaded_at" not in plan


def test_uploads_are_parsed_once_and_only_aggregates_are_shuffled(spark, awkward_dir):
    profile_df = profile_upload_columns(
        county.load(spark, awkward_dir, "upload_objects")
    )
    assert get_physical_plan(profile_df).count("makeValid") == 1
    (shuffled_columns,) = get_operator_input_columns(profile_df, "Exchange")
    assert not {"body", "_text", "_all", "records"} & shuffled_columns


def test_only_partially_selected_files_are_shuffled_when_broadcast_is_disabled(
    spark, tmp_path
):
    for name, start in {"finished": 0, "begun": 10, "new": 20}.items():
        write_tree(
            tmp_path,
            {
                f"{name}.parquet": parquet_bytes(
                    key=range(start, start + 10), body=[b"x"] * 10
                )
            },
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df, n_selected = select_objects(
            spark.read.parquet(str(tmp_path)), spark.range(15, 30).toDF("key"), "key"
        )
        # Corrupt the pruned file to verify that it is not read again.
        write_tree(tmp_path, {"finished.parquet": b"ruined"})
        assert n_selected == 15
        assert_same_rows(df.select("key"), zip(range(15, 30)))
        join_plan, scan_plan = (
            df._jdf.queryExecution().optimizedPlan().children().apply(i) for i in (0, 1)
        )
        assert (
            "begun.parquet" in join_plan.toString()
            and "new.parquet" not in join_plan.toString()
        )
        assert "Join" not in scan_plan.toString()


def test_rows_read_from_file_listing_are_not_auto_broadcast(spark, tmp_path):
    folder = write_tree(tmp_path, {"a.csv": b"n\n1\n"})
    for location in (folder, f"{folder}/a.csv"):
        df = Feed.at(spark, location, ["n"]).cells()
        assert "Broadcast" not in get_physical_plan(df.join(df, "n"))


def test_table_is_repartitioned_only_when_it_has_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(100 * cores, numPartitions=cores).write.parquet(
        str(tmp_path / "many.parquet")
    )
    spark.range(100, numPartitions=1).write.parquet(str(tmp_path / "one.parquet"))
    assert "Exchange" not in get_physical_plan(
        load_table(spark, str(tmp_path / "many.parquet"), "id bigint", spread=True)
    )
    assert (
        load_table(
            spark, str(tmp_path / "one.parquet"), "id bigint", spread=True
        ).rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize(
    "plan, unread", [(cells.table_shape, "state"), (cells.csv_type_overrides, "note")]
)
def test_unused_columns_are_pruned(spark, awkward_dir, plan, unread):
    assert f"{unread}#" not in get_physical_plan(plan(spark, awkward_dir))


def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(cells.type_blockers(spark, awkward_dir)),
    )
