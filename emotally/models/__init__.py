"""Models trained on chat. Features are aggregated in Spark; only parameters are collected to the driver."""
