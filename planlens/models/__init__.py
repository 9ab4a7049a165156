"""Models trained on the stored plans.

Each model is fitted from counts and exact sums that Spark aggregates over all examples. There is no
sampling, so results are independent of row order and partitioning.
"""
