"""Default parameters for the batch jobs."""

DISTRICT = 27
OFFICE = f"U.S. Rep {DISTRICT}"
COUNTY_NAME = "QUORVANE"

# Fraction of interior points retained when simplifying large outlines and mosaics of small areas.
KEEP_OUTLINES = 0.05
KEEP_MOSAICS = 0.02

# Simplification levels compared in reports, as percentages of interior points retained.
KEEP_PERCENTS = (1, 2, 5, 10, 20)

# Maps each tract vintage to the plan in effect when it was published.
PLAN_OF_VINTAGE = {2010: 2006, 2012: 2012}

# Intersections of at most this many square metres count as touching rather than overlapping.
TOUCH_TOLERANCE_M2 = 1.0

CENSUS_YEAR = 2010
LATEST_ELECTION = 2014
