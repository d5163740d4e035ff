import pytest

from smeltery.llm.sieve import sieve


@pytest.mark.parametrize(("max_slots", "most"), [(2**20, 2_000), (1, 10_000)])
def test_no_false_negatives_regardless_of_filter_saturation(
    spark, monkeypatch, max_slots, most
):
    monkeypatch.setattr("smeltery.llm.sieve.MAX_SLOTS", max_slots)
    keys_df = spark.range(-5_000, 5_000, 20).selectExpr("int(id) AS id")
    candidate_ids = [
        row.id for row in sieve(spark.range(-5_000, 5_000), keys_df, "id").collect()
    ]
    assert set(candidate_ids) >= set(range(-5_000, 5_000, 20))
    assert len(set(candidate_ids)) == len(candidate_ids) <= most


def test_empty_key_set_filters_out_all_rows(spark):
    assert sieve(spark.range(10), spark.range(0), "id").collect() == []
