"""How much work decoding plans for each response."""

import pytest

from tallyframe.operators import ingest
from tallyframe.sources import payloads


def _responses(spark):
    return spark.createDataFrame([], payloads.EXTRACTIONS_SCHEMA)


def test_fields_of_an_item_are_read_once(spark):
    plan = payloads.decode(_responses(spark))._jdf.queryExecution().analyzed().toString()
    assert plan.count("$.qty") == 1 and plan.count("$.price") == 1


def test_columns_that_follow_from_others_are_not_shuffled(spark):
    plan = ingest.documents(_responses(spark))._jdf.queryExecution().analyzed().toString()
    below = plan[plan.rindex("Window"):]
    assert "doc_id" in below and "entity_name" not in below and "is_error" not in below


def test_responses_that_come_again_are_left_out_before_decoding(spark):
    known, batch = (spark.createDataFrame([(i,) for i in seqs], "seq long") for seqs in ((1, 3), (3, 4, 1, 4)))
    assert [r.seq for r in ingest.only_later(batch, known).collect()] == [4, 4]
    assert ingest.only_later(batch, known.limit(0)).count() == 4
    with pytest.raises(ValueError, match="response 2 is new but earlier than 3"):
        ingest.only_later(batch.union(spark.range(2, 3)), known)
