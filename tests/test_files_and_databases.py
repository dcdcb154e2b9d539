import json
import sys
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from almanac.scratch import create_scratch_folder, scratch_scope, get_shared_folder
from almanac.session import run_concurrently
from almanac.sources.files import read_documents, write_csv
from almanac.sources.filesystem import Location
from tests.samples import collect_sorted

DAY = date(2024, 1, 2)


def test_write_csv_round_trips_values(frame, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\",
        "ไทย",
        "null",
        "#x",
        '""',
    ]
    rows = [
        (text, n, n / 3, [text, "1"], datetime(2024, 3, 10, 2, 30))
        for n, text in enumerate(texts)
    ]
    df = frame(
        "text string, n int, x double, codes array<string>, at timestamp_ntz", rows
    ).coalesce(1)
    write_csv(df.limit(1), str(tmp_path / "out"))
    assert collect_sorted(write_csv(df, str(tmp_path / "out"))) == collect_sorted(df)
    assert (
        next((tmp_path / "out").glob("*.csv"))
        .read_text()
        .startswith("text,n,x,codes,at\n,0,")
    )


def test_write_csv_refuses_to_overwrite_non_export_folder(frame, tmp_path):
    with pytest.raises(FileExistsError):
        write_csv(frame("n int", [(1,)]), str(tmp_path))


def test_read_documents_returns_whole_file_as_one_row(spark, tmp_path):
    body = json.dumps({"name": "ไทย"}, indent=2, ensure_ascii=False)
    (tmp_path / "a.json").write_text(body)
    assert collect_sorted(read_documents(spark, str(tmp_path)), "body") == [(body,)]


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/c"}
            )
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_path = create_scratch_folder(spark, "before")
    with scratch_scope():
        (scoped_path,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
        assert Location(spark, scoped_path).exists()
    assert (
        Location(spark, outer_path).exists()
        and not Location(spark, scoped_path).exists()
    )
