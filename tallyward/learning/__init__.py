"""Machine learning models on Spark. Each is trained on an earlier period and evaluated on a later one."""
