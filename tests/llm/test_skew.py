"""Test query plans under skew: a third of the rows share one text and auto-broadcast is disabled."""

import re

import pytest

from foldspar.llm.exact_duplicates import drop_duplicates, mark_duplicates
from foldspar.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def executed_plan(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    docs = documents(
        spark, [generate_text(i * bool(i % 3), 8) for i in range(9000)], partitions=8
    )

    def run_and_explain(operator, expected_count):
        result = operator(docs)
        assert len(result.collect()) == expected_count
        result.explain()
        return capsys.readouterr().out.split("Initial Plan")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "operator, rows", [(mark_duplicates, 9000), (drop_near_duplicates, 6001)]
)
def test_hot_key_triggers_skew_join(executed_plan, operator, rows):
    assert "skew=true" in executed_plan(operator, rows)


def test_drop_duplicates_partitions_by_keep_id(executed_plan):
    exchanges = re.findall(
        r"Exchange hashpartitioning.*", executed_plan(drop_duplicates, 6001)
    )
    assert exchanges and all("keep_id" in exchange for exchange in exchanges)
