"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

# Maximum rows and bytes to broadcast. Larger DataFrames use a shuffle join.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 1024 * 1024

# Maximum rows per group that a task sorts or holds. Larger inputs are split into slices this size.
TASK_ROWS = 500_000

# Maximum records, arcs or lines per file that a single task writes.
ROWS_PER_FILE = 100_000

# Maximum numeric values that a task sorts as a single array.
TASK_VALUES = 2_000_000

# Maximum points from each layer that a spatial join task compares at once.
JOIN_POINTS = 200_000

# Maximum points per map for single-task junction detection. Larger maps are grouped by point.
MAP_POINTS = 200_000

# Total points across all the small maps that one task splits into arcs.
POINTS_PER_TASK = 2_000_000

# Minimum maps per core at which arcs can stay partitioned by map without leaving cores idle.
MAPS_PER_CORE = 4

# Bytes of a shapefile that a task decodes at once.
SHAPEFILE_BLOCK_BYTES = 16 * 1024 * 1024

# Number of streaming state partitions allowed even when there are fewer cores.
STATE_PARTITIONS = 24
