"""Level merging, encoding and exact seeded splits."""

from __future__ import annotations

import pytest
from quarry.plans import auctions
from tests.support import assert_same


@pytest.mark.parametrize("name", ["auction_outcome_rates", "auction_close_level_pairs",
                                  "auction_level_merge", "auction_one_hot", "auction_split",
                                  "auction_remap_levels"])
def test_auction_jobs_match_sql(spark, odd, name):
    assert_same(getattr(auctions, name)(spark, odd), getattr(auctions, name.upper() + "_SQL"), odd)


def test_merge_laws(spark, small):
    parents = auctions.auction_level_merge(spark, small).collect()
    order = {(r.variable, r.level): r.ord for r in auctions.ordered_rates(auctions.auctions(spark, small)).collect()}
    by_level = {(r.variable, r.level): r.parent for r in parents}
    for (var, level), parent in by_level.items():
        assert order[(var, parent)] <= order[(var, level)]
        assert by_level[(var, parent)] == parent


def test_one_hot_sums_to_one(spark, small):
    rows = auctions.auction_one_hot(spark, small).collect()
    for r in rows:
        for var, levels in auctions.ONE_HOT_LEVELS.items():
            vals = [r[f"{var}_{lv}"] for lv in levels]
            assert all(v is None for v in vals) or sum(vals) == 1


def test_remap_keeps_nulls_and_unknown_levels(spark, small):
    remapped = auctions.auction_remap_levels(spark, small)
    raw = auctions.auctions(spark, small)
    joined = remapped.alias("m").join(raw.alias("r"), "auction_id")
    assert joined.where("r.category IS NULL AND m.category IS NOT NULL").count() == 0
    assert remapped.count() == raw.count()
