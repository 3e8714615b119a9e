"""NumPy kernels that run inside Spark tasks on batches that are already bounded in size."""
