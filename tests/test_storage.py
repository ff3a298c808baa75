"""Where jobs write: below the session's checkpoint folder, in a fresh schema per run."""

from keyflow.storage import new_workspace, path_exists, read_small_file, work_root, write_small_file


def test_work_root_is_the_session_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert work_root(spark) == root


def test_workspaces_are_fresh_and_below_the_root(spark):
    a, b = new_workspace(spark, "t"), new_workspace(spark, "t")
    assert a.root != b.root and a.schema != b.schema
    assert a.root.startswith(work_root(spark))
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(a.table("one"))
    location = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {a.table('one')}").collect()
                if r.col_name == "Location"][0]
    assert location.startswith(a.root) or location.replace("file:", "").startswith(a.root.replace("file:", ""))


def test_small_files_round_trip(spark):
    ws = new_workspace(spark, "t")
    path = ws.path("notes", "entry.json")
    write_small_file(spark, path, '{"a": "é"}\n')
    assert path_exists(spark, path) and read_small_file(spark, path) == '{"a": "é"}\n'
    write_small_file(spark, path, "replaced")
    assert read_small_file(spark, path) == "replaced"
