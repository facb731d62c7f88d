import numpy as np
import pytest

from dealflow.llm.bitmaps import build_bitmap, might_contain, bitmap_filtered_join
from tests.comparing import assert_same_rows


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    bits_df = spark.range(20_000).selectExpr(
        "shiftrightunsigned(xxhash64(id), 1) AS bit"
    )
    bitmap = build_bitmap(bits_df, max_bytes=1 << 20)
    assert might_contain(bitmap, bits_df.toArrow()["bit"].to_numpy()).all()
    assert (
        might_contain(
            bitmap, np.random.default_rng(0).integers(2**63, size=20_000)
        ).mean()
        < 0.07
    )
    assert len(build_bitmap(bits_df, max_bytes=100)) == 100


@pytest.mark.parametrize(("listed", "max_bytes"), [(100, 1 << 20), (100, 8), (0, 8)])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_bitmap_filtered_join_matches_plain_join_with_null_and_skewed_keys(
    spark, as_if_large, how, listed, max_bytes
):
    left_df = spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key", "id AS bit"
    )
    right_df = spark.range(listed).selectExpr("nullif(7 * id, 0) AS key", "id AS note")
    assert_same_rows(
        bitmap_filtered_join(left_df, right_df, "key", how, max_bytes),
        left_df.join(right_df, "key", how),
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="one type"):
        bitmap_filtered_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id", "inner", 8
        )
