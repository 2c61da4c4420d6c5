import pytest

from farelake.operators.joins import semi_join
from farelake.storage.loads import LoadLog


@pytest.mark.parametrize("keys", [1000, 20_000])
def test_pruning_filter_for_many_keys_is_compact_and_keeps_all_matches(
    spark, tmp_path, keys
):
    log = LoadLog(spark, f"{tmp_path}/log", key="id")
    log.append("first", spark.range(30_000))
    keys_df = spark.range(keys)
    pruning_filter = log.near(keys_df)
    assert len(str(pruning_filter)) < 10_000
    assert semi_join(log.rows(pruning_filter), keys_df, ["id"]).count() == keys
