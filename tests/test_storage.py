from types import SimpleNamespace

import pytest

from planlens.storage import (
    cached,
    find_paths,
    materialize,
    measured,
    resolve_output_dir,
    get_shared_root,
)
from tests.builders import settings


def test_scratch_data_and_default_outputs_use_configured_checkpoint_dir(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/"}):
            first_dir = resolve_output_dir(spark, None)
            second_dir = resolve_output_dir(spark, None)
            materialize(spark.range(1))
            measured(spark.range(1))
    assert first_dir != second_dir and first_dir.startswith(f"{tmp_path}/planlens-")
    assert resolve_output_dir(spark, "given") == "given"
    assert list(tmp_path.glob("*/rdd-*")) and list(
        tmp_path.glob("planlens-scratch-*/*.parquet")
    )


def test_session_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(3).selectExpr("java_method('java.lang.System', 'nanoTime')")
    )
    assert df.collect() == df.collect()


def test_cached_dataframe_is_file_backed_and_cleaned_up_on_error(spark):
    with pytest.raises(OSError), cached(spark.range(3)) as df:
        files = df.inputFiles()
        assert files and df.count() == 3 and not df.storageLevel.useMemory
        raise OSError
    assert not any(find_paths(spark, path) for path in files)
