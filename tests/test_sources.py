"""Tests for CSV sources, the workspace and upserts."""

import csv
import io
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import settings
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.errors import ConfigurationError, SourceError
from stayline.functions.values import normalize_missing_values
from stayline.operators.audit import value_profile
from stayline.operators.bounded import create_literal_df
from stayline.sources.delivery import (
    STRICT_CSV_OPTIONS,
    read_csv,
    read_raw_sources,
    write_csv,
    write_raw_sources,
)
from stayline.sources.keyed import KeyedTable
from stayline.sources.schemas import SCHEMAS
from stayline.sources.scratch import (
    CHECKPOINT_SETTING,
    get_persistent_folder,
    create_scratch_folder,
)
from stayline.sources.tables import read_raw_tables, spread
from stayline.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    run_named_sql,
    table,
)


@pytest.mark.parametrize("line_feed", ["\n", ""])
def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path, line_feed):
    # The phone numbers and edge-case city names are synthetic test data.
    cities = [
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\r",
        " padded\t",
        " ",
        '"',
        '""',
        "#x",
    ]
    cities += [
        "Béja",
        "Be\u0301ja",
        "تونس",
        "😀",
        "null",
        "NaN",
        "nul\0byte",
        "\ufeffmark",
        "x" * 30_000,
        "",
        None,
    ]
    cities = [city and city.replace("\n", line_feed) for city in cities]
    ages = [float("nan"), float("inf"), -float("inf"), -0.0, 5e-324, 0.1 + 0.2, None]
    rows = [
        {
            "subscriber_id": 2**63 - 1 - i,
            "msisdn": "+00216" if i % 2 else "007",
            "age": ages[i % 7],
            "contact_city": city,
        }
        for i, city in enumerate(cities)
    ]
    source_df = table(spark, "sociodemo", [*rows, *rows[:3], {}])
    write_csv(source_df, str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), SCHEMAS["sociodemo"]),
        normalize_missing_values(source_df),
    )


def test_raw_source_round_trip_preserves_control_totals(spark, each_data_dir, tmp_path):
    sources = write_raw_sources(
        spark, read_raw_tables(spark, each_data_dir), str(tmp_path)
    )
    assert_same_rows(
        value_profile(read_raw_sources(spark, sources)),
        run_named_sql("value_profile", each_data_dir),
    )


@pytest.mark.parametrize("note", ["late", "very\nlate"])
@pytest.mark.parametrize(("start", "line_end"), [("", "\n"), ("\ufeff", "\r\n")])
def test_columns_are_matched_by_name(spark, tmp_path, note, start, line_end):
    lines = [
        "PERIODE,note,revenu_furfait_data_dinar,Subscriber_ID",
        f'2024/07,"{note}",1.5,3',
        "",
    ]
    (tmp_path / "bundles.csv").write_bytes((start + line_end.join(lines)).encode())
    df = read_csv(spark, str(tmp_path / "bundles.csv"), SCHEMAS["data_bundle"])
    assert df.columns == [*SCHEMAS["data_bundle"].names, "note"]
    assert_same_rows(df, [(3, "2024/07", 1.5, note)])


def test_large_csv_without_multiline_records_is_read_in_parallel(spark, tmp_path):
    path = tmp_path / "bundles.csv"
    path.write_text(
        "subscriber_id,periode,revenu_furfait_data_dinar\n"
        + '4100000001,"2024/07",1.5\n' * 400_000
    )
    df = read_csv(spark, str(path), SCHEMAS["data_bundle"])
    per_task = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(per_task) > 1 and sum(per_task) == 400_000


def test_multiline_csv_keeps_other_files_splittable(spark, tmp_path):
    header = "subscriber_id,periode,revenu_furfait_data_dinar\n"
    (tmp_path / "large.csv").write_text(header + '4100000001,"2024/07",1.5\n' * 400_000)
    (tmp_path / "odd one.csv").write_text(header + '7,"2024\n07",1.5\n')
    df = read_csv(spark, str(tmp_path), SCHEMAS["data_bundle"])
    per_task = sorted(df.groupBy("periode", F.spark_partition_id()).count().collect())
    assert (
        per_task[0][::2] == ("2024\n07", 1)
        and len(per_task) > 2
        and sum(row[2] for row in per_task) == 400_001
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(
            spark,
            str(tmp_path / "odd one.csv"),
            SCHEMAS["data_bundle"],
            multiline=False,
        ).collect()


@pytest.fixture
def small_blocks(spark):
    """Configure Spark to split even small files into multiple partitions and Arrow batches."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def notes_schema() -> StructType:
    return StructType.fromDDL("id long, note string, other string")


def write_notes_csv(path: Path, rows: list[tuple], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC).writerows(
        [notes_schema().names, *rows]
    )
    path.write_bytes(buffer.getvalue().encode())
    return str(path)


def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path):
    rows = [(key, f"line {key}\nand the next", "x") for key in range(300_000)]
    df = read_csv(spark, write_notes_csv(tmp_path / "notes.csv", rows), notes_schema())
    per_task = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("id"), F.sum(F.length("note")))
        .collect()
    )
    _, counts, id_totals, lengths = zip(*per_task)
    assert max(counts) < 150_000 and sum(counts) == 300_000
    assert (sum(id_totals), sum(lengths)) == (
        sum(range(300_000)),
        sum(len(note) for _, note, _ in rows),
    )


@pytest.mark.usefixtures("small_blocks")
def test_input_splits_ignore_config_changes_after_scan(spark, tmp_path):
    rows = [(key, "a\nb\nc\nd", "x") for key in range(1_000)]
    df = read_csv(spark, write_notes_csv(tmp_path / "notes.csv", rows), notes_schema())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "777")
    assert_same_rows(df, rows)


def read_multiline_csv(spark, path: Path):
    reader = spark.read.schema(notes_schema()).options(
        **STRICT_CSV_OPTIONS, multiLine=True, lineSep="\n"
    )
    return reader.csv(str(path))


def test_large_multiline_csv_with_unescaped_quotes_is_read_in_parallel(spark, tmp_path):
    lines = (f'{key},"line\n{key}",{key}" disk\n' for key in range(300_000))
    (tmp_path / "notes.csv").write_text("".join(["id,note,other\n", *lines]))
    is_intact = F.expr(
        """note = concat('line\\n', id) and other = concat(id, '" disk')"""
    )
    df = read_csv(spark, str(tmp_path), notes_schema())
    _, counts, id_totals = zip(
        *df.groupBy(F.spark_partition_id())
        .agg(F.count_if(is_intact), F.sum("id"))
        .collect()
    )
    assert (
        max(counts) < 150_000
        and sum(counts) == 300_000
        and sum(id_totals) == sum(range(300_000))
    )


@pytest.mark.usefixtures("small_blocks")
def test_parallel_read_preserves_unicode_noncharacters_next_to_newlines(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = ["".join(rng.choices('\uffff\ufffe01\n",', k=6)) for _ in range(1_000)]
    rows = list(zip(range(1_000), texts, reversed(texts)))
    df = read_csv(spark, write_notes_csv(tmp_path / "notes.csv", rows), notes_schema())
    assert_same_rows(df, rows)
    assert (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500
    )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("n_later_rows", [0, 1_000])
def test_read_csv_raises_on_unterminated_quote(spark, tmp_path, n_later_rows):
    # Synthetic test file, deliberately malformed.
    (tmp_path / "notes.csv").write_text(
        'id,note,other\n1,"a\nb",x\n2,x,"never closed' + "\n3,x,y" * n_later_rows
    )
    with pytest.raises(SourceError, match="notes.csv ends inside a quoted value"):
        read_csv(spark, str(tmp_path), notes_schema())


def test_multiline_read_raises_on_malformed_record_or_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nid,note,other\n1,"a\nb",x\n\n')
    assert_same_rows(read_csv(spark, str(tmp_path), notes_schema()), [(1, "a\nb", "x")])
    for text, message in (
        ('id,other,note\n2,"a\nb",x\n', "header"),
        ('id,note,other\n2,"a\nb",x,y\n', "MALFORMED"),
    ):
        (tmp_path / "b.csv").write_text(text)
        with pytest.raises((Py4JJavaError, SparkRuntimeException), match=message):
            read_csv(spark, str(tmp_path), notes_schema()).collect()


def test_read_csv_raises_on_missing_source_missing_column_or_invalid_value(
    spark, tmp_path
):
    path = tmp_path / "bundles.csv"
    with pytest.raises(SourceError, match="No source"):
        read_csv(spark, str(path), SCHEMAS["data_bundle"])
    path.write_text("subscriber_id,periode\n1,202407\n")
    with pytest.raises(SourceError, match="revenu_furfait_data_dinar"):
        read_csv(spark, str(path), SCHEMAS["data_bundle"])
    path.write_text("subscriber_id,periode,revenu_furfait_data_dinar\n1,202407,much\n")
    with pytest.raises(
        SparkRuntimeException, match="revenu_furfait_data_dinar is not a double"
    ):
        read_csv(spark, str(path), SCHEMAS["data_bundle"]).collect()
    path.write_text("subscriber_id,periode,revenu_furfait_data_dinar\n1,202407,1,5\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), SCHEMAS["data_bundle"]).collect()


def test_read_csv_parses_numeric_formats_from_other_tools(spark, tmp_path):
    path = tmp_path / "bundles.csv"
    path.write_text(
        'subscriber_id,periode,revenu_furfait_data_dinar\n10.0,202407,nan\n"",202407.0,-inf\n'
    )
    expected = [(10, "202407", None), (None, "202407.0", -float("inf"))]
    assert_same_rows(read_csv(spark, str(path), SCHEMAS["data_bundle"]), expected)


def test_single_row_group_is_repartitioned_across_cores_even_when_filtered(
    spark, workspace
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100 * cores, 1, 1).selectExpr(
        "id div 2 as id", "nullif(id % 3, 0) as split"
    )
    result_df = spread(workspace.write("rows", df), min_task_rows=100)
    assert_same_rows(result_df, df)
    assert (
        result_df.filter("id % 2 = 0").select(F.spark_partition_id()).distinct().count()
        > cores / 2
    )


@pytest.mark.parametrize(("n_rows", "n_files"), [(0, 1), (199, 1), (100_000, None)])
def test_small_or_well_partitioned_tables_are_not_repartitioned(
    spark, workspace, n_rows, n_files
):
    stored_df = workspace.write("rows", spark.range(0, n_rows, 1, n_files))
    assert spread(stored_df, min_task_rows=100) is stored_df


def test_single_file_with_many_row_groups_is_not_repartitioned(spark, tmp_path):
    df = spark.range(0, 200_000, 1, 1).select(F.xxhash64("id").alias("value"))
    df.write.option("parquet.block.size", 4_096).parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spread(stored_df, min_task_rows=100) is stored_df
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_partitioned_tables_preserve_schema_when_empty(spark, workspace):
    df = create_literal_df(
        spark, [(date(2024, 7, 1), 1), (None, 2)], "month date, x int"
    )
    assert_same_rows(workspace.write("t", df, ["month"]), df)
    workspace.write_partition("t", df.limit(0), "month", None)
    assert_same_rows(workspace.read("t"), df.filter("x = 1"))
    assert workspace.write("t", df.limit(0), ["month"]).dtypes == df.dtypes
    assert workspace.read("t").isEmpty()
    with pytest.raises(SourceError):
        workspace.read("other")


def test_workspace_read_rejects_incomplete_tables(spark, workspace):
    df = spark.range(4).selectExpr("id", "id % 2 as part")
    df.write.parquet(workspace.path("foreign"))
    assert_same_rows(workspace.read("foreign"), df)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        workspace.path("unmarked")
    )

    workspace.write("stopped", df, ["part"])
    with pytest.raises(SparkRuntimeException):
        workspace.replace_partitions(
            "stopped", df.filter("assert_true(id < 3) is null"), ["part"]
        )
    for name in ("unmarked", "stopped"):
        with pytest.raises(SourceError, match="unfinished"):
            workspace.read(name)
    assert_same_rows(workspace.replace_partitions("stopped", df, ["part"]), df)


@pytest.mark.parametrize("is_set", [True, False])
def test_scratch_folder_defaults_to_warehouse_unless_configured(
    spark, tmp_path, monkeypatch, is_set
):
    # Stub the config and checkpoint directory to simulate a new session.
    settings = {"spark.sql.warehouse.dir": f"file:{tmp_path}/warehouse"}
    settings |= {CHECKPOINT_SETTING: f"file:{tmp_path}/shared"} if is_set else {}
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(spark.conf), "get", staticmethod(settings.get))
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    first = create_scratch_folder(spark, "a")
    second = create_scratch_folder(spark, "a")
    assert first != second and first.startswith(
        f"file:{tmp_path}/{'shared' if is_set else 'warehouse'}/"
    )


def test_local_default_folder_is_rejected_on_cluster(spark, tmp_path, monkeypatch):
    # Stub the master, config and checkpoint directory to simulate a new session.
    settings = {"spark.sql.warehouse.dir": str(tmp_path / "warehouse")}
    monkeypatch.setattr(type(spark.conf), "get", staticmethod(settings.get))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "a")
    settings[CHECKPOINT_SETTING] = str(tmp_path / "mounted")
    assert get_persistent_folder(spark) == str(tmp_path / "mounted")


def make_versioned_rows(spark, start: int, stop: int, step: int, version: int):
    return spark.range(start, stop, step).withColumn("v", F.lit(version))


def test_upsert_does_not_rewrite_base_and_key_lookup_is_pushed_down(spark, workspace):
    keyed = KeyedTable(workspace, "t", ["id"])
    keyed.upsert(make_versioned_rows(spark, 0, 200_000, 1, 0))
    base_mtimes = get_file_mtimes(keyed.folders().first().path)
    keyed.upsert(make_versioned_rows(spark, 0, 200_000, 100, 1))
    base, delta = keyed.folders().collect()
    assert (
        base_mtimes
        and get_file_mtimes(base.path) == base_mtimes
        and spark.read.parquet(delta.path).count() == 2_000
    )
    assert_same_rows(keyed.read().groupBy("v").count(), [(0, 198_000), (1, 2_000)])

    before_df, after_df = keyed.changes_since(1)
    assert "PushedFilters: [In(id" in get_physical_plan(before_df)
    assert_same_rows(
        before_df.union(after_df),
        [(key, value) for key in range(0, 200_000, 100) for value in (0, 1)],
    )


def test_deltas_are_merged_then_compacted_into_base(spark, workspace):
    keyed = KeyedTable(workspace, "t", ["id"], max_deltas=2)
    expected = {}
    for version, (start, stop) in enumerate(
        [(0, 100), (0, 3), (2, 5), (90, 130), (4, 6)]
    ):
        keyed.upsert(make_versioned_rows(spark, start, stop, 1, version))
        expected |= dict.fromkeys(range(start, stop), version)
        assert_same_rows(keyed.read(), expected.items())
        assert (keyed.changes_since(1) is None) == (version == 4)
    keyed.compact()
    assert "Join" not in get_physical_plan(keyed.read())
    assert_same_rows(keyed.read(), expected.items())


def test_upsert_interrupted_during_commit_is_not_visible(spark, workspace, monkeypatch):
    keyed = KeyedTable(workspace, "t", ["id"])
    write_note = Workspace.write_note
    keyed.upsert(make_versioned_rows(spark, 0, 10, 1, 1))

    def write_incomplete_manifest(self, name, content):
        write_note(self, name, None if "manifest" in name else content)

    with monkeypatch.context() as patched:
        patched.setattr(Workspace, "write_note", write_incomplete_manifest)
        keyed.upsert(make_versioned_rows(spark, 5, 20, 1, 2))
    assert_same_rows(keyed.read(), [(key, 1) for key in range(10)])
    keyed.upsert(make_versioned_rows(spark, 5, 20, 1, 2))
    assert_same_rows(keyed.read(), [(key, 1 if key < 5 else 2) for key in range(20)])


def get_folder_states(keyed: KeyedTable) -> list[str]:
    folders = keyed.folders().collect()
    on_disk = Path(keyed.workspace.path(keyed.name)).glob("part_*")
    assert sorted(row.path for row in folders) == sorted(map(str, on_disk))
    return sorted(row.state for row in folders)


def test_read_snapshot_is_isolated_from_later_upserts_and_compactions(spark, workspace):
    keyed = KeyedTable(workspace, "t", ["id"], max_deltas=1)
    snapshots = []
    for version in range(4):
        keyed.upsert(make_versioned_rows(spark, 0, 10, 1, version))
        snapshots.append(keyed.read())
    keyed.compact()
    for version, snapshot_df in enumerate(snapshots):
        assert_same_rows(snapshot_df, [(key, version) for key in range(10)])
    assert get_folder_states(keyed) == ["live"] + ["retained"] * 6


def test_cleanup_removes_only_expired_folders_from_current_run(spark, workspace):
    previous_run_table = KeyedTable(workspace, "t", ["id"], retention=timedelta(0))
    previous_run_table.upsert(make_versioned_rows(spark, 0, 10, 1, 0))
    keyed = replace(previous_run_table)
    keyed.upsert(make_versioned_rows(spark, 0, 5, 1, 1))
    base_dir, delta_dir = (Path(row.path) for row in keyed.folders().collect())
    keyed.compact()
    assert get_folder_states(keyed) == ["expired", "expired", "live"]
    keyed.upsert(make_versioned_rows(spark, 0, 2, 1, 2))
    assert (
        base_dir.exists()
        and not delta_dir.exists()
        and get_folder_states(keyed) == ["expired", "live", "live"]
    )
    assert_same_rows(keyed.read(), enumerate([2, 2, 1, 1, 1, 0, 0, 0, 0, 0]))
