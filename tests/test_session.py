"""Work folder helpers."""

from clickloom.session import checkpoint_root, materialize, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_materialize_round_trip(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    back = materialize(df, "numbers")
    assert sorted(r.n for r in back.collect()) == list(range(100))
