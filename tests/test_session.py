"""The shared working folder comes from the session, and every run gets its own folder."""

from estatelens.session import run_dir, shared_dir


def test_run_folders_are_unique_and_under_the_shared_folder(spark):
    root = shared_dir(spark).rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
