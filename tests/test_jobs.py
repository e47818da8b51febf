"""Whole jobs and queries that read the results of several operators."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from quarry.operators import ratings as RT
from quarry.plans import  ratings, recommend
from quarry.sources.images import read_images
from tests.conftest import data_dir
from tests.support import assert_same


def test_approximate_activity_lies_near_the_exact(spark, small):
    clean = ratings.clean(spark, small)
    shares = [0.94, 0.96, 0.97, 0.98, 0.99, 1.0]
    exact = {(r.axis, round(r.p, 2)): r.value for r in RT.activity_quantiles(clean, shares).collect()}
    rows = ratings.activity_quantiles_approx(spark, small).collect()
    assert len(rows) == 6
    for r in rows:
        assert exact[r.axis, round(r.p - 0.01, 2)] <= r.value <= exact[r.axis, round(r.p + 0.01, 2)]


@pytest.mark.parametrize("name", ["item_cf_predicted_ratings", "most_recommended_items", "neighbor_in_degrees"])
def test_recommendation_reports_match_sql(spark, name):
    folder = data_dir("sf0.1")
    assert assert_same(getattr(recommend, name)(spark, folder), getattr(recommend, f"{name.upper()}_SQL"), folder) > 0


def test_image_files_are_decoded_or_reported(spark, tmp_path):
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    grey = [[0, 51, 102], [153, 204, 255]]
    lines = b"".join(b"\0" + bytes(line) for line in grey)
    header = struct.pack(">IIBBBBB", 3, 2, 8, 0, 0, 0, 0)
    (tmp_path / "good.png").write_bytes(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))
    (tmp_path / "bad.png").write_bytes(b"not an image")
    found, unreadable = read_images(spark, str(tmp_path), "image")
    (row,) = found.collect()
    assert (row.kind, row.height, row.width) == ("image", 2, 3) and row.pixels == pytest.approx([0, 0.2, 0.4, 0.6, 0.8, 1.0])
    assert [r.path.rsplit("/", 1)[1] for r in unreadable.collect()] == ["bad.png"]
