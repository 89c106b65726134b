"""The live leaderboard that goes on from landed history."""

import json
from ticklens.streaming import seeded


def test_kafka_offsets(spark):
    cutovers = spark.createDataFrame([("ticks", 1, 70)], seeded.CUTOVER_SCHEMA)
    assert json.loads(seeded.starting_offsets(cutovers, {"ticks": 2})) == {"ticks": {"0": -2, "1": 70}}
