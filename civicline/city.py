"""City and dataset constants shared across jobs."""

from datetime import UTC, datetime

# The initial load reads updates after this timestamp, which is also where the marts start.
HISTORY_START = datetime(2025, 1, 1, tzinfo=UTC)

# Requests that took a year or more to close are treated as administrative cleanup.
MAX_RESOLUTION_HOURS = 8760

BOROUGHS = ("BROOKLYN", "BRONX", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# The city's bounding box (inclusive) and the degree-to-meter conversion factors within it.
LATITUDE_RANGE = (40.4, 40.95)
LONGITUDE_RANGE = (-74.3, -73.7)
METERS_PER_DEGREE_LATITUDE = 111_200
METERS_PER_DEGREE_LONGITUDE = 84_300
