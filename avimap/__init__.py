"""avimap: PySpark analytics for dated, geotagged bird sightings.

Sightings are tagged with the zone polygons that contain them (a distributed
point-in-polygon join), stored as Parquet, and analysed with Spark DataFrames:
species shares per zone as a map layer, species totals over a period,
space-time range reports, data-quality checks, checklist statistics, sketches,
streaming upkeep of the tagged table, and an MLlib classifier that predicts a
sighting's taxon category from its names.
"""

from __future__ import annotations

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's code inside pickled UDFs.

    Python workers on executors then run the few pandas UDFs of this package
    without the package being installed there.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
