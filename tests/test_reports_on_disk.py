"""What the report jobs leave on disk: CSV files, map layers and quarantine tables."""

from __future__ import annotations

import numpy as np
import pytest

from avimap.plans import species

SQUARE = [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 9.0}, {"x": 9.0, "y": 9.0}, {"x": 9.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]


def _ring(x0, x1, clockwise=True):
    ring = np.array([(x0, x0), (x0, x1), (x1, x1), (x1, x0), (x0, x0)], float)
    return ring if clockwise else ring[::-1]


def test_csv_report_keeps_outer_spaces_and_order(spark, scratch):
    # Names made up for the test.
    rows = [(" Grey Heron ", 5), ("Grey Heron", 7), ("\tReed, \"Warbler\"", 1)]
    species.write_species_totals_report(
        spark.createDataFrame(rows, "common_name string, num_observations bigint"), f"{scratch}/report"
    )
    files = spark.read.text(f"{scratch}/report")
    assert files.inputFiles() and len(files.inputFiles()) == 1
    back = spark.read.csv(f"{scratch}/report", header=True, escape='"')
    assert [r.common_name for r in back.collect()] == ["Grey Heron", " Grey Heron ", "\tReed, \"Warbler\""]
