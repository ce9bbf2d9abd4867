"""noisegrid: road-noise monitoring data work on Spark.

The package turns monthly station workbooks into clean, UTC-stamped readings,
merges new and corrected data into keyed tables, computes energy-averaged levels
(hourly, monthly, by hour of day, day/night), finds daily and overall peaks, and
produces per-station exports and map-ready layers.  Every operator is a function
from DataFrames to DataFrames built on Spark's own expressions, so the same code
runs on a laptop and on a cluster.

Layout:
    functions/  column expressions (energy mean, time slots, text cleaning)
    sources/    stored tables and landed workbooks
    operators/  parsing, rollups, peaks, stations, merges and checks
    sinks/      per-station exports and the workbook encoder
    plans/      whole jobs that compose operators and write tables
    streaming/  continuous versions of the hourly rollup, peaks and ingest
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
