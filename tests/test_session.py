"""The shared work folder follows the session setting."""

from tipoff.session import fresh_path, work_dir


def test_fresh_paths_live_under_the_work_folder_and_differ(spark):
    base = work_dir(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
    assert spark.sparkContext.getCheckpointDir()
