"""Extracts laid out along a space-filling curve."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mapframes.operators.filters import filter_bbox
from mapframes.sinks.extract import curve_position, write_extract
from mapframes.sources.catalog import read_table

WINDOW = (-34.1, 35.9, -33.9, 36.1)


def _rows_read(folder: str, window) -> tuple[int, int]:
    """Rows in the row groups whose statistics a box filter can't rule out, and in all."""
    xmin, ymin, xmax, ymax = window
    read = rows = 0
    for path in glob.glob(f"{folder}/theme=*/type=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            low, high = (lambda c: stats[f"bbox.{c}"].min), (lambda c: stats[f"bbox.{c}"].max)
            rows += group.num_rows
            if high("xmax") >= xmin and low("xmin") <= xmax and high("ymax") >= ymin and low("ymin") <= ymax:
                read += group.num_rows
    return read, rows


def test_a_window_skips_most_row_groups(spark, small, scratch):
    addresses = read_table(spark, small, "addresses").orderBy(F.xxhash64("id"))
    options = {"row_group_rows": 200}
    plain = write_extract(addresses, f"{scratch}/plain", options=options)
    sorted_ = write_extract(addresses, f"{scratch}/curve", options=options, curve_order=True)
    assert _rows_read(f"{scratch}/plain", WINDOW)[0] == addresses.count()
    read, rows = _rows_read(f"{scratch}/curve", WINDOW)
    inside = filter_bbox(addresses, WINDOW).count()
    assert rows == addresses.count() and inside <= read < 0.35 * rows
    ids = lambda df: sorted(r.id for r in filter_bbox(df, WINDOW).select("id").collect())
    assert ids(sorted_) == ids(plain) and len(ids(plain)) == inside


def test_positions_interleave_the_bits_of_both_axes(spark):
    pick = random.Random(5)
    places = [(x := pick.uniform(-200, 200), x, y := pick.uniform(-95, 95), y) for _ in range(200)] + [(180.0, 180.0, 90.0, 90.0), None]
    table = spark.createDataFrame([(p,) for p in places], "bbox struct<xmin:double,xmax:double,ymin:double,ymax:double>")
    for box, position in table.select("bbox", curve_position()).collect():
        if box is None:
            assert position is None
            continue
        x, y = (min(65535, max(0, int((v / span + 0.5) * 65536 // 1))) for v, span in ((box.xmin, 360), (box.ymin, 180)))
        assert position == sum(((x >> b & 1) << 2 * b) | ((y >> b & 1) << 2 * b + 1) for b in range(16))
