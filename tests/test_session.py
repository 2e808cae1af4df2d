import os
import subprocess
import sys
import tempfile

from rivulet.session import checkpoint_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from rivulet.session import build_session
from rivulet.plans import custom, streams
spark = build_session("local[2]", "ship-check", 2)
spark.sparkContext.setCheckpointDir({ckpt!r})
print("rows", custom.custom_line_filter(spark, {base!r}).count())
print("replayed", streams.custom_source_ingest(spark, {base!r}).count())
print("running", streams.running_max_keyed_state(spark, {base!r}).count())
spark.stop()
"""


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark)
    assert checkpoint_root(spark) == checkpoint_root(spark)


def test_python_workers_import_the_package_from_any_directory(sf_small):
    elsewhere = tempfile.mkdtemp(prefix="rivulet-cwd-")
    script = SCRIPT.format(repo=REPO, ckpt=tempfile.mkdtemp(prefix="rivulet-ck-"), base=sf_small)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=elsewhere, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout and "replayed " in done.stdout and "running " in done.stdout


def test_large_input_settings_scale_with_cores():
    from rivulet.session import large_input_settings

    settings = large_input_settings(4000, "hdfs:///shared/ck")
    assert settings["spark.sql.shuffle.partitions"] == "12000"
    assert settings["spark.checkpoint.dir"] == "hdfs:///shared/ck"
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert large_input_settings(8, "/x")["spark.sql.shuffle.partitions"] == "200"
