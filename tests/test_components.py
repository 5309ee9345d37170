"""Components of long chains, and strict reading of malformed lines."""

import random

import pytest

from rowgate.operators.components import linked_components
from rowgate.plans import records
from rowgate.sources.records import parse_records, raw_values


def test_long_chain_settles(spark):
    names = list(range(5000))
    random.Random(3).shuffle(names)
    links = [*zip(names, names[1:]), (9000, 9001), (9001, 9000), (9002, 9002), (None, 1)]
    got = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: 0 for n in range(1, 5000)} | {9001: 9000}


@pytest.mark.parametrize("line", ["{'id': 1, 'age': 3}", '{"age": NaN}', '{"age": Infinity}', "{id: 1}"])
def test_text_outside_the_json_standard_is_corrupt(spark, line):
    lines = spark.createDataFrame([(1, line), (2, '{"id": 1, "age": 3}')], "line_id long, line string")
    got = {r.line_id: (r.age, r.corrupt_text) for r in parse_records(lines).collect()}
    assert got == {1: (None, line), 2: (3, None)}
    assert {r.line_id for r in raw_values(lines).select("line_id").collect()} == {2}


def test_valid_records_reach_the_given_topics(spark, small_dir):
    class Recorder:
        def publish(self, messages):
            self.rows = messages.collect()

    topics = Recorder()
    returned = records.sink_kafka_records(spark, small_dir, topics).collect()
    assert sorted(topics.rows) == sorted(returned) and {r.topic for r in topics.rows} == {"person"}
    assert len(returned) == records.valid_rows(spark, small_dir).count()
