"""Publishing of checked versions: refused and interrupted ones leave readers where they were."""

import datetime as dt
import os
from urllib.parse import urlparse

import pytest

from helpers import data_dir
from starload.functions.keys import hashed_key
from starload.plans import publish, star
from starload.tables import RawTables


def test_refused_and_interrupted_versions_stay_unseen(spark, scratch, monkeypatch):
    raw = RawTables(spark, data_dir("sf0.001"))
    published = publish.PublishedStar(spark, scratch)
    assert published.visible() is None

    early, good = publish.publish_versions(raw, published, ["2019-12-31", "2024-12-31"]).collect()
    assert not early.published and early.visible_cutoff is None and early.visible_revenue is None
    assert early.reasons == [f"{name} has no rows" for name in star.DEFAULT_TARGET_ORDER]
    assert good.published and good.reasons == [] and good.visible_cutoff == dt.date(2024, 12, 31)

    # No fact may lack its registration: the same data is now refused.
    monkeypatch.setattr(publish, "MAX_UNMATCHED_PERCENT", 0)
    [strict] = publish.publish_versions(raw, published, ["2024-06-30"]).collect()
    assert not strict.published and "have no registration" in strict.reasons[0]
    assert (strict.visible_cutoff, strict.visible_revenue) == (good.visible_cutoff, good.visible_revenue)

    def stopped(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(publish, "check_star", stopped)
    with pytest.raises(RuntimeError):
        publish.publish_versions(raw, published, ["2024-06-30"])
    cutoff, tables = published.visible()
    assert cutoff == good.visible_cutoff and publish.linked_revenue(tables) == good.visible_revenue


def test_hashed_keys_are_stored_in_little_room(spark, scratch):
    version = publish.PublishedStar(spark, scratch).new_version()
    version.overwrite(spark.range(50_000).select(hashed_key("FACT", "id").alias("key")), "FACT")
    size = sum(os.path.getsize(urlparse(f).path) for f in version.table("FACT").inputFiles())
    assert size < 25 * 50_000     # a key has 36 characters, but only 16 random bytes
