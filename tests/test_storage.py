from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.building import DAY, event, make_staged_df, make_raw_df, utc_ts
from tests.comparing import assert_same_rows, collect_single_row, collect_sorted_tuples
from usage_ledger.operators.codec import encode_events, events_from_messages
from usage_ledger.schemas import MESSAGE, STAGED_EVENT, STORED_EVENT
from usage_ledger.session import default_settings, new_run_dir, get_shared_dir
from usage_ledger.sources import topics
from usage_ledger.sources.databases import (
    get_configured_database,
    get_embedded_database,
)
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import (
    JdbcTable,
    ParquetTable,
    SegmentedTable,
    scan_table,
)
from usage_ledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from usage_ledger.sources.versioned import VersionedTable
from usage_ledger.sources.warehouse import Warehouse

FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


def with_failing_column(df):
    return df.withColumn(
        "id", F.when(F.col("id") < 0, F.col("id")).otherwise(F.raise_error("disk full"))
    )


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_run_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.cbo.enabled") == "true"
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"


def test_replace_keeps_previous_version_readable(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    original_df = table.replace(make_raw_df(spark, event(id=1)))
    table.replace(original_df.withColumn("id", F.col("id") + 1))
    assert (
        collect_sorted_tuples(original_df, "id"),
        collect_sorted_tuples(table.read(spark), "id"),
    ) == ([(1,)], [(2,)])
    (superseded_path,) = table.superseded(spark)
    assert collect_sorted_tuples(spark.read.parquet(superseded_path), "id") == [(1,)]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    df = table.replace(make_raw_df(spark, event(id=1)))
    with pytest.raises(PySparkException):
        table.replace(with_failing_column(df))
    assert collect_sorted_tuples(table.read(spark), "id") == [(1,)]


def test_withdrawn_table_is_unreadable_until_rewritten(spark, tmp_path):
    table = VersionedTable(str(tmp_path))
    df = table.replace(make_raw_df(spark, event()))
    table.withdraw(spark)
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    assert table.replace(df).count() == 1


def test_replace_days_does_not_rewrite_other_partitions(spark, tmp_path):
    table = VersionedTable(str(tmp_path), day_of="event_at")
    table.replace(
        make_raw_df(
            spark,
            event(id=1, event_at=utc_ts(0)),
            event(id=2, event_at=utc_ts(DAY)),
            event(id=3),
        )
    )
    untouched_files = table.read(spark, [FIRST_DAY, None]).inputFiles()
    table.replace_days(make_raw_df(spark, event(id=4, event_at=utc_ts(DAY + 1))))
    assert collect_sorted_tuples(table.read(spark), "id") == [(1,), (3,), (4,)]
    assert sorted(table.read(spark, [FIRST_DAY, None]).inputFiles()) == sorted(
        untouched_files
    )


def test_date_partitioned_table_reads_only_requested_partitions(spark, tmp_path):
    table = ParquetTable(str(tmp_path / "events"), STAGED_EVENT, day_of="event_at")
    assert not table.exists(spark)
    table.append(make_staged_df(spark, event(DAY - 1, id=1), event(DAY, id=2)))
    assert collect_sorted_tuples(table.read(spark, [SECOND_DAY]), "id") == [(2,)]
    assert table.read(spark).schema == STAGED_EVENT
    assert (
        scan_table(spark, table).count() == scan_table(spark, table.path).count() == 2
    )


def test_segment_append_is_atomic_and_idempotent(spark, tmp_path):
    table = SegmentedTable(str(tmp_path), STORED_EVENT)
    df = make_raw_df(spark, event())
    with pytest.raises(PySparkException):
        table.append(with_failing_column(df), "first")
    with patch.object(Folder, "reveal", side_effect=OSError), pytest.raises(OSError):
        table.append(df, "first")
    assert table.read(spark).count() == 0
    table.append(df, "first")
    table.append(df, "first")
    assert table.read(spark).count() == 1


def test_missing_directory_raises_and_is_not_created(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderTopic(missing_path).read_stream(spark, "earliest", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse(missing_path).register_views(spark)
    assert not Path(missing_path).exists()


def test_identical_messages_get_unique_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    duplicate_event = event()
    for _ in range(2):
        topic.publish(
            encode_events(make_raw_df(spark, *[duplicate_event] * 5).repartition(2))
        )
    assert (
        len(set(collect_sorted_tuples(events_from_messages(topic.read(spark)), "id")))
        == 10
    )


def test_kafka_options_and_records(spark):
    topic = KafkaTopic("broker:9092", "usage", {"minPartitions": "64"})
    assert topic.consumer_options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "usage",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.producer_options()["topic"] == "usage"
    produced_df = to_kafka_records(encode_events(make_raw_df(spark, event(team="ops"))))
    assert produced_df.columns == ["value"]
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(3), "offset": F.lit(7).cast("long"), "timestamp": F.now()}
    )
    assert from_kafka_records(consumed_df).dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE
    ]
    assert collect_sorted_tuples(
        events_from_messages(from_kafka_records(consumed_df)), "topic_partition", "team"
    ) == [(3, "ops")]


def test_jdbc_table_round_trips_rows_and_reads_in_parallel(spark, tmp_path):
    table = get_embedded_database(spark, str(tmp_path)).events
    edge_case = event(
        id=900,
        team="",
        feature=" é\t" * 20_000,
        user_id=None,
        event_at=utc_ts(0.000001),
    )
    df = make_raw_df(spark, event(id=1), edge_case, edge_case, {"id": 2})
    table.append(df.filter("id = 1"))
    table.append(df.filter("id <> 1"))
    assert_same_rows(table.read(spark), df)
    assert table.read(spark).rdd.getNumPartitions() == table.connections
    assert collect_single_row(table.read(spark).filter("team = 'data'"))["id"] == 1
    assert Path(tmp_path, "events").is_dir()


def test_jdbc_connection_uses_session_config_and_omits_password_from_repr(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_configured_database(session)
    # Dummy URL and password, used only in this test.
    session.conf.set(
        "spark.usage_ledger.jdbc.url", "jdbc:postgresql://db.example/usage"
    )
    session.conf.set("spark.usage_ledger.jdbc.password", "not-a-secret")
    table = get_configured_database(session).events
    assert (table.url, table.options) == (
        "jdbc:postgresql://db.example/usage",
        {"password": "not-a-secret"},
    )
    assert "not-a-secret" not in repr(table)


@pytest.mark.parametrize("bad_loads", [1, 3])
def test_jdbc_append_does_not_duplicate_rows_on_task_retry(spark, tmp_path, bad_loads):
    table = get_embedded_database(spark, str(tmp_path)).events
    duplicate_event = event()
    df = make_raw_df(spark, duplicate_event, duplicate_event, event())
    original_insert = JdbcTable._insert
    pending_retries = [True] * bad_loads

    def insert_with_retry_after_commit(self, batch_df):
        original_insert(self, batch_df)
        if not batch_df.isEmpty() and pending_retries and pending_retries.pop():
            original_insert(self, batch_df.limit(1))

    with patch.object(JdbcTable, "_insert", insert_with_retry_after_commit):
        if bad_loads == 1:
            table.append(df)
        else:
            with pytest.raises(RuntimeError, match="nothing was added"):
                table.append(df)
    assert_same_rows(table.read(spark), df if bad_loads == 1 else df.limit(0))
    catalog = JdbcTable(
        table.url,
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t",
        table.options,
    )
    assert collect_sorted_tuples(catalog.read(spark)) == [("INFERENCE_EVENTS",)]


def test_publish_fails_when_segment_offsets_are_exhausted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "_OFFSETS_PER_SEGMENT", 2)
    with pytest.raises(PySparkException, match="too many messages"):
        FolderTopic(str(tmp_path)).publish(
            encode_events(make_raw_df(spark, event(), event(), event())).coalesce(1)
        )


def test_topics_get_default_batch_size_limit_unless_configured(spark):
    assert "maxOffsetsPerTrigger" in KafkaTopic("broker", "events").in_batches(
        spark
    ).consumer_options("latest")
    for topic in (
        KafkaTopic("b", "t", {"maxOffsetsPerTrigger": "5"}),
        FolderTopic("t", {"maxFilesPerTrigger": "1"}),
    ):
        assert topic.in_batches(spark) == topic


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    seconds = F.when(F.col("id") > 0, F.col("id") % DAY).otherwise(DAY)
    table = VersionedTable(str(tmp_path), day_of="at")
    table.replace(
        session.range(100_000, numPartitions=4).withColumn(
            "at", F.timestamp_seconds(seconds)
        )
    )
    large_day_file_count, small_day_file_count = (
        len(table.read(session, [date(1970, 1, day)]).inputFiles()) for day in (1, 2)
    )
    assert large_day_file_count > 1 and small_day_file_count == 1
