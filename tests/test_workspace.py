from cinelink import workspace


def test_output_root_is_stable_and_beside_checkpoints(spark):
    root = workspace.output_root(spark)
    assert root == workspace.output_root(spark)
    assert workspace.stable_dir(spark, "x", "/a/b") == workspace.stable_dir(spark, "x", "/a/b")
    assert workspace.fresh_dir(spark, "x") != workspace.fresh_dir(spark, "x")
    assert workspace.checkpoint_dir(spark)


def test_output_root_setting_wins(spark, scratch):
    spark.conf.set(workspace.OUTPUT_ROOT_CONF, scratch)
    try:
        assert workspace.output_root(spark) == scratch
        assert workspace.fresh_dir(spark, "q").startswith(scratch + "/q-")
    finally:
        spark.conf.unset(workspace.OUTPUT_ROOT_CONF)


def test_output_root_does_not_move_when_checkpoints_start(spark):
    before = workspace.output_root(spark)
    workspace.checkpoint_dir(spark)
    assert workspace.output_root(spark) == before
