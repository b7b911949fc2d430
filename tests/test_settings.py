"""The recommended session settings reach a builder."""

from staylens.settings import configure, recommended


class Recorder:
    def __init__(self):
        self.conf = {}

    def config(self, key, value):
        self.conf[key] = value
        return self


def test_configure_applies_every_recommended_setting():
    builder = configure(Recorder(), shuffle_partitions=4000)
    assert builder.conf == recommended(4000)
    assert builder.conf["spark.sql.shuffle.partitions"] == "4000"
    assert builder.conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert builder.conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
