"""Session helpers: object-store settings, the shared work folder."""

from tessera.session import checkpoint_root, object_store_conf, run_folder


def test_object_store_settings_keep_tls_on_by_default():
    conf = object_store_conf("https://store.example:9000", "made-up-key", "made-up-secret")  # made up for the test
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "https://store.example:9000"
    assert object_store_conf("e", "k", "s", tls=False)["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_run_folders_live_under_the_configured_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root + "/runs/job-") and a != b


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_cluster_session_without_a_shared_folder_is_an_error():
    import pytest

    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
    assert checkpoint_root(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})) == "hdfs:///shared/ck"


def test_command_line_lists_runners_over_a_table_folder():
    from tessera.__main__ import available

    found = available()
    assert {"taxi_tip_report", "ledger_daily_report", "zone_graph_analysis", "log_stream_monitor"} <= set(found)
    assert "load_ledger_batch" not in found and "write_enriched_transactions" not in found
