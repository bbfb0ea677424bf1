"""Tests for warehouse tables, batch tables, exports and scratch space."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import get_executed_plan, collect_sorted_tuples
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.session import run_concurrently, settings, get_shared_dir
from tillhouse.sources.batches import UpsertTable
from tillhouse.sources.export import export_csv, read_export
from tillhouse.sources.warehouse import (
    CatalogTables,
    MissingTableError,
    Warehouse,
    read_first_existing,
)
from tillhouse.streaming.arrivals import log_batch_with_history
from tillhouse.streaming.trigger import run_available_now


def test_replace_with_empty_dataframe_overwrites_data_and_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] {x}"))
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", create_local_dataframe(spark, [], "other string"))
    assert warehouse.read("numbers").columns == ["other"]
    assert warehouse.read("numbers").count() == 0


def test_failed_replace_leaves_previous_version_readable(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('refused')) AS id"
    )
    with pytest.raises(Exception, match="refused"):
        warehouse.replace("numbers", failing_df)
    assert warehouse.read("numbers").count() == 3
    warehouse.replace("numbers", original_df.filter("id > 0"))
    assert (original_df.count(), warehouse.read("numbers").count()) == (3, 2)


def test_small_batch_prunes_history_scan(spark, warehouse):
    def make_orders(start, end):
        return spark.range(start, end, 1, 1).selectExpr(
            "format_string('SO-%07d', id) AS order_id"
        )

    log_table = warehouse.batches("arrivals")
    log_batch_with_history(
        make_orders(0, 1_500_000).orderBy(F.hash("order_id")).coalesce(1),
        log_table,
        0,
        "order_id",
    )
    late_and_recent_df = make_orders(400_000, 400_010).union(
        make_orders(1_499_000, 1_501_000)
    )
    history_df = log_batch_with_history(
        late_and_recent_df, log_table, 1, "order_id"
    ).filter("NOT is_new")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(history_df.collect()) == 1_010
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1_010 <= scan.metrics().apply("numOutputRows").value() < 75_000


def test_append_enforces_schema_and_preserves_existing_rows(spark, warehouse):
    schema = "id int COMMENT 'a number'"
    warehouse.append("log", spark.range(1), schema)
    warehouse.append("log", spark.range(2), schema)
    assert collect_sorted_tuples(warehouse.read("log")) == [(0,), (0,), (1,)]
    assert warehouse.read("log").schema["id"].metadata == {"comment": "a number"}
    with pytest.raises(ValueError, match="other than"):
        warehouse.append("log", spark.range(1), "id bigint")


def test_path_traversal_in_table_name_is_rejected(warehouse):
    with pytest.raises(ValueError):
        warehouse.folder("../elsewhere")


def test_reads_first_existing_candidate_table(spark, warehouse):
    warehouse.replace("second_choice", spark.range(2)).createOrReplaceTempView(
        "second_choice"
    )
    for tables in (warehouse, CatalogTables(spark)):
        assert (
            read_first_existing(tables, ["first_choice", "second_choice"]).count() == 2
        )
        with pytest.raises(MissingTableError, match="first_choice"):
            read_first_existing(tables, ["first_choice"])


def test_batch_append_is_idempotent_and_visible_only_after_commit(spark, warehouse):
    table = warehouse.batches("events")
    table.append(spark.range(1), 0)
    table.append(spark.range(1), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(5).write.options(**no_success_marker).parquet(f"{table.folder}/batch=1")
    assert collect_sorted_tuples(warehouse.read("events")) == [(0,)]

    table.append(spark.range(1, 2).withColumn("added", lit("x")), 1)
    assert collect_sorted_tuples(warehouse.read("events")) == [(0, None), (1, "x")]


def test_stream_skips_uncommitted_batch_and_replay_preserves_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.batches("events")
    consumed_rows = []

    def consume_stream():
        stream_df = table.stream("id long")
        run_available_now(
            stream_df,
            warehouse,
            "follower",
            lambda batch_df, _: consumed_rows.extend(collect_sorted_tuples(batch_df)),
        )
        return sorted(consumed_rows)

    assert consume_stream() == []
    table.append(spark.range(1), -1)
    table.append(spark.range(10, 11), 10)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(5).write.options(**no_success_marker).parquet(f"{table.folder}/batch=1")
    uncommitted_files = set(Path(table.folder, "batch=1").iterdir())
    assert consume_stream() == [(0,), (10,)]

    for _ in range(2):
        assert collect_sorted_tuples(table.append(spark.range(1, 2), 1)) == [(1,)]
        assert consume_stream() == [(0,), (1,), (10,)]
    assert table.batch_ids() == [-1, 1, 10]
    assert set(Path(table.folder, "batch=1").iterdir()) == uncommitted_files


def test_upserts_are_idempotent_across_replays_and_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("seen").alias("seen"))

    table = UpsertTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    for batch_id, keys in enumerate(["ab", "bc", "", "aad", "b"]):
        batch_df = create_local_dataframe(
            spark, [(key, 1) for key in keys], "key string, seen bigint"
        )
        for _ in range(2):
            table.merge(batch_df, batch_id, sum_by_key)
        expected |= {key: expected.get(key, 0) + keys.count(key) for key in keys}
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert sorted(path.name for path in tmp_path.glob("snapshots/*")) == [
        "batch=0",
        "batch=3",
    ]
    assert spark.read.parquet(str(tmp_path / "changes" / "batch=4")).count() == 1


def test_snapshot_does_not_reshuffle_pre_aggregated_batch(spark, tmp_path):
    aggregated_dfs = []

    def sum_by_key(df):
        aggregated_dfs.append(df.groupBy("key").agg(F.sum("count").alias("count")))
        return aggregated_dfs[-1]

    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, keys in enumerate(["aab", "", "bcc"]):
        batch_df = create_local_dataframe(spark, [(key,) for key in keys], "key string")
        table.merge(
            batch_df.groupBy("key").count(), batch_id, sum_by_key, rewrite_all=True
        )
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 2), ("c", 2)]
    assert "Exchange" not in get_executed_plan(aggregated_dfs[-1]).partition("Union")[0]


def test_csv_export_round_trips_with_spark_and_python_readers(spark, tmp_path):
    texts = ["a,b", 'say "hi"', '"', " padded ", "l1\nl2", "l1\r\nl2", "cr\r"]
    texts += [
        "back\\",
        '\\"',
        "#靴",
        "\ttab\t",
        "nul\x00",
        "\u2028",
        " ",
        "\n",
        "x" * 100_000,
    ]
    df = create_local_dataframe(
        spark, [(text, 0.1 + 0.2) for text in texts], "text string, value double"
    )
    export_csv(spark.range(50), str(tmp_path))
    export_dir = export_csv(df.repartition(2), str(tmp_path))

    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted_tuples(df)
    csv_rows = []
    for path in Path(export_dir).glob("part-*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            csv_rows += [
                (row["text"], float(row["value"])) for row in csv.DictReader(file)
            ]
    assert sorted(csv_rows) == collect_sorted_tuples(df)


def test_export_preserves_unrelated_files(spark, tmp_path):
    unrelated_paths = [tmp_path / "notes.txt", tmp_path / "part-numbers.csv"]
    for path in unrelated_paths:
        path.write_text("keep me")
    df = spark.range(1)
    export_csv(df, str(tmp_path))
    assert [path.read_text() for path in unrelated_paths] == ["keep me"] * 2
    assert collect_sorted_tuples(read_export(spark, str(tmp_path), df.schema)) == [(0,)]


def test_failed_export_leaves_previous_export_readable(spark, tmp_path):
    df = spark.range(3)
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), df.schema)
    export_csv(df, str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('refused')) AS id"
    )
    with pytest.raises(Exception, match="refused"):
        export_csv(failing_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted_tuples(df)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
