"""Column expressions and the two NumPy kernels that run on executors."""
